-- Processed deliveries and tables whose statistics or archive fall short.
WITH expected AS (
  SELECT file_id, file_status, table_name
  FROM delivery_file, (VALUES ('nummeraanduiding', true), ('verblijfsobject', true), ('ligplaats', true),
    ('standplaats', true), ('openbareruimte', true), ('woonplaats', true), ('pand', true),
    ('adresseerbaarobjectnevenadres', false), ('gemeente_woonplaats', false)) AS t(table_name, keyed)
  WHERE file_status IN ('Updated', 'Archived')
), judged AS (
  SELECT e.file_id, e.table_name, e.file_status, s.dup_count,
    (SELECT count(*) FROM delivery_duplicate d WHERE d.file_id = e.file_id AND d.table_name = e.table_name) AS archived_rows,
    s.file_id IS NULL AS missing,
    e.table_name NOT IN ('adresseerbaarobjectnevenadres', 'gemeente_woonplaats') AS keyed
  FROM expected e LEFT JOIN delivery_stats s ON s.file_id = e.file_id AND s.table_name = e.table_name
), named AS (
  SELECT *, CASE WHEN missing THEN 'no_statistics' WHEN keyed AND dup_count IS NULL THEN 'not_cleaned'
    WHEN keyed AND archived_rows < dup_count THEN 'archive_incomplete' END AS problem
  FROM judged
)
SELECT file_id, table_name, file_status, problem, dup_count, archived_rows FROM named WHERE problem IS NOT NULL
