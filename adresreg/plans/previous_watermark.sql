-- The mark W of every ledger delivery and keyed table.
WITH t AS (
  SELECT 'nummeraanduiding' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM nummeraanduiding
  UNION ALL SELECT 'verblijfsobject' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM verblijfsobject
  UNION ALL SELECT 'ligplaats' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM ligplaats
  UNION ALL SELECT 'standplaats' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM standplaats
  UNION ALL SELECT 'openbareruimte' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM openbareruimte
  UNION ALL SELECT 'woonplaats' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM woonplaats
  UNION ALL SELECT 'pand' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM pand
), names AS (SELECT * FROM (VALUES ('nummeraanduiding'), ('verblijfsobject'), ('ligplaats'), ('standplaats'), ('openbareruimte'), ('woonplaats'), ('pand')) v(table_name))
SELECT d.file_id, n.table_name,
       (CASE WHEN p.file_id IS NOT NULL
             THEN coalesce((SELECT max(gid) FROM t WHERE t.table_name = n.table_name AND t.file_id <= d.file_id - 1), 0)
             ELSE 0 END)::BIGINT AS w
FROM delivery_file d CROSS JOIN names n
LEFT JOIN delivery_file p ON p.file_id = d.file_id - 1 AND p.file_status IN ('Updated', 'Archived')
