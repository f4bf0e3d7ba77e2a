-- Rows a mark-0 pass removes, with the row that supersedes them.
WITH t AS (
  SELECT 'nummeraanduiding' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM nummeraanduiding
  UNION ALL SELECT 'verblijfsobject' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM verblijfsobject
  UNION ALL SELECT 'ligplaats' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM ligplaats
  UNION ALL SELECT 'standplaats' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM standplaats
  UNION ALL SELECT 'openbareruimte' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM openbareruimte
  UNION ALL SELECT 'woonplaats' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM woonplaats
  UNION ALL SELECT 'pand' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM pand
), g AS (
  SELECT table_name, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid, max(gid) AS kept_gid, count(*) AS n
  FROM t WHERE identificatie IS NOT NULL AND aanduidingrecordinactief IS NOT NULL AND aanduidingrecordcorrectie IS NOT NULL AND begindatumtijdvakgeldigheid IS NOT NULL GROUP BY table_name, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid
)
SELECT t.table_name, t.gid, g.kept_gid, t.identificatie
FROM t JOIN g USING (table_name, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid)
WHERE g.n > 1 AND t.gid < g.kept_gid
