-- Lateness of rows per table and delivery, in months after their validity start.
WITH t AS (
  SELECT 'nummeraanduiding' AS table_name, file_id, begindatumtijdvakgeldigheid AS b FROM nummeraanduiding
  UNION ALL SELECT 'verblijfsobject' AS table_name, file_id, begindatumtijdvakgeldigheid AS b FROM verblijfsobject
  UNION ALL SELECT 'ligplaats' AS table_name, file_id, begindatumtijdvakgeldigheid AS b FROM ligplaats
  UNION ALL SELECT 'standplaats' AS table_name, file_id, begindatumtijdvakgeldigheid AS b FROM standplaats
  UNION ALL SELECT 'openbareruimte' AS table_name, file_id, begindatumtijdvakgeldigheid AS b FROM openbareruimte
  UNION ALL SELECT 'woonplaats' AS table_name, file_id, begindatumtijdvakgeldigheid AS b FROM woonplaats
  UNION ALL SELECT 'pand' AS table_name, file_id, begindatumtijdvakgeldigheid AS b FROM pand
  UNION ALL SELECT 'adresseerbaarobjectnevenadres' AS table_name, file_id, begindatumtijdvakgeldigheid AS b FROM adresseerbaarobjectnevenadres
), l AS (
  SELECT table_name, file_id, b,
         CASE WHEN b IS NOT NULL
              THEN file_id - (1001 + greatest((year(b) - 2021) * 12 + month(b) - 1, 0)) END AS late
  FROM t
)
SELECT table_name, file_id, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE b IS NULL)::BIGINT AS null_begin,
       count(*) FILTER (WHERE late <= 0)::BIGINT AS on_time,
       count(*) FILTER (WHERE late = 1)::BIGINT AS late_1,
       count(*) FILTER (WHERE late BETWEEN 2 AND 6)::BIGINT AS late_2_6,
       count(*) FILTER (WHERE late > 6)::BIGINT AS later,
       max(late)::INTEGER AS max_lateness
FROM l GROUP BY table_name, file_id
