-- Whole-table duplicate check per keyed table.
WITH t AS (
  SELECT 'nummeraanduiding' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM nummeraanduiding
  UNION ALL SELECT 'verblijfsobject' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM verblijfsobject
  UNION ALL SELECT 'ligplaats' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM ligplaats
  UNION ALL SELECT 'standplaats' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM standplaats
  UNION ALL SELECT 'openbareruimte' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM openbareruimte
  UNION ALL SELECT 'woonplaats' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM woonplaats
  UNION ALL SELECT 'pand' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM pand
), g AS (
  SELECT table_name, count(*) AS n FROM t GROUP BY table_name, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid HAVING count(*) > 1
)
SELECT names.table_name, count(g.n)::BIGINT AS dup_groups, coalesce(sum(g.n), 0)::BIGINT AS dup_count,
       coalesce(sum(g.n - 1), 0)::BIGINT AS surplus_rows
FROM (SELECT * FROM (VALUES ('nummeraanduiding'), ('verblijfsobject'), ('ligplaats'), ('standplaats'), ('openbareruimte'), ('woonplaats'), ('pand')) v(table_name)) names LEFT JOIN g USING (table_name)
GROUP BY names.table_name
