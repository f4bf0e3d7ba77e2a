-- Rows with a NULL record-key part and the names of those parts.
WITH t AS (
  SELECT 'nummeraanduiding' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM nummeraanduiding
  UNION ALL SELECT 'verblijfsobject' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM verblijfsobject
  UNION ALL SELECT 'ligplaats' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM ligplaats
  UNION ALL SELECT 'standplaats' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM standplaats
  UNION ALL SELECT 'openbareruimte' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM openbareruimte
  UNION ALL SELECT 'woonplaats' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM woonplaats
  UNION ALL SELECT 'pand' AS table_name, gid, file_id, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, begindatumtijdvakgeldigheid FROM pand
)
SELECT table_name, gid, identificatie, file_id,
       list_filter([CASE WHEN identificatie IS NULL THEN 'identificatie' END,
                    CASE WHEN aanduidingrecordinactief IS NULL THEN 'aanduidingrecordinactief' END,
                    CASE WHEN aanduidingrecordcorrectie IS NULL THEN 'aanduidingrecordcorrectie' END,
                    CASE WHEN begindatumtijdvakgeldigheid IS NULL THEN 'begindatumtijdvakgeldigheid' END],
                   lambda x: x IS NOT NULL) AS null_parts
FROM t
WHERE NOT (identificatie IS NOT NULL AND aanduidingrecordinactief IS NOT NULL AND aanduidingrecordcorrectie IS NOT NULL AND begindatumtijdvakgeldigheid IS NOT NULL)
