-- Every key group delivery 1003's cleaning resolves, with its surviving gid.
WITH t AS (
  SELECT * FROM (
  SELECT 'nummeraanduiding' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM nummeraanduiding
  UNION ALL SELECT 'verblijfsobject' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM verblijfsobject
  UNION ALL SELECT 'ligplaats' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM ligplaats
  UNION ALL SELECT 'standplaats' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM standplaats
  UNION ALL SELECT 'openbareruimte' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM openbareruimte
  UNION ALL SELECT 'woonplaats' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM woonplaats
  UNION ALL SELECT 'pand' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM pand
  ) WHERE file_id <= 1003
), marks AS (
  SELECT n.table_name,
         CASE WHEN EXISTS (SELECT 1 FROM delivery_file WHERE file_id = 1003 - 1 AND file_status IN ('Updated', 'Archived'))
              THEN coalesce((SELECT max(gid) FROM t WHERE t.table_name = n.table_name AND t.file_id <= 1003 - 1), 0)
              ELSE 0 END AS w
  FROM (SELECT * FROM (VALUES ('nummeraanduiding'), ('verblijfsobject'), ('ligplaats'), ('standplaats'), ('openbareruimte'), ('woonplaats'), ('pand')) v(table_name)) n
), inb AS (
  SELECT t.table_name, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid, max(gid) AS winner_gid
  FROM t JOIN marks USING (table_name)
  WHERE t.gid > marks.w
  GROUP BY t.table_name, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid
  HAVING count(*) > 1
), acr AS (
  SELECT t.table_name, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid,
         count(*) FILTER (WHERE t.gid <= marks.w)::BIGINT AS old_rows,
         count(*) FILTER (WHERE t.gid > marks.w)::BIGINT AS new_rows,
         max(t.gid) FILTER (WHERE t.gid > marks.w) AS max_gid
  FROM t JOIN marks USING (table_name)
  WHERE identificatie IS NOT NULL AND aanduidingrecordinactief IS NOT NULL AND aanduidingrecordcorrectie IS NOT NULL AND begindatumtijdvakgeldigheid IS NOT NULL
  GROUP BY t.table_name, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid
  HAVING count(*) FILTER (WHERE t.gid <= marks.w) > 0 AND count(*) FILTER (WHERE t.gid > marks.w) > 0
)
SELECT * FROM inb
UNION
SELECT table_name, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid, max_gid AS winner_gid FROM acr
