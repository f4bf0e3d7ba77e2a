-- Ledger and event rows that break a ledger rule.
WITH d AS (SELECT * FROM delivery_file), e AS (SELECT * FROM ledger_event),
dn AS (SELECT DISTINCT ON (file_id) file_id, downloaded_name, log_file_name FROM d),
v AS (
  SELECT 'delivery_file' AS source, file_id::BIGINT AS row_id, 'not_null' AS rule FROM d
  WHERE file_id IS NULL OR file_type IS NULL OR file_status IS NULL OR update_url IS NULL OR modify_dt IS NULL
  UNION ALL SELECT 'delivery_file', file_id, 'primary_key' FROM d
  WHERE file_id IN (SELECT file_id FROM d GROUP BY file_id HAVING count(*) > 1)
  UNION ALL SELECT 'delivery_file', file_id, 'unique_url' FROM d
  WHERE update_url IN (SELECT update_url FROM d GROUP BY update_url HAVING count(*) > 1)
  UNION ALL SELECT 'delivery_file', file_id, 'domain_type' FROM d WHERE file_type <> 'BAG'
  UNION ALL SELECT 'delivery_file', file_id, 'domain_status' FROM d
  WHERE file_status NOT IN ('Registered', 'Downloaded', 'Updated', 'Error', 'Archived')
  UNION ALL SELECT 'delivery_file', file_id, 'needs_download_name' FROM d
  WHERE file_status IN ('Downloaded', 'Updated') AND downloaded_name IS NULL
  UNION ALL SELECT 'delivery_file', file_id, 'needs_log_name' FROM d
  WHERE file_status = 'Updated' AND log_file_name IS NULL
  UNION ALL SELECT 'ledger_event', event_id, 'duplicate_event' FROM e GROUP BY event_id HAVING count(*) > 1
  UNION ALL SELECT 'ledger_event', event_id, 'domain_action' FROM e WHERE action NOT IN ('register', 'status')
  UNION ALL SELECT 'ledger_event', e.event_id, 'foreign_key' FROM e LEFT JOIN dn ON dn.file_id = e.file_id
  WHERE e.action = 'status' AND e.file_id IS NOT NULL AND dn.file_id IS NULL
  UNION ALL SELECT 'ledger_event', event_id, 'domain_status' FROM e
  WHERE action = 'status' AND (file_status IS NULL
                               OR file_status NOT IN ('Registered', 'Downloaded', 'Updated', 'Error', 'Archived'))
  UNION ALL SELECT 'ledger_event', e.event_id, 'needs_download_name' FROM e LEFT JOIN dn ON dn.file_id = e.file_id
  WHERE e.action = 'status' AND e.file_status IN ('Downloaded', 'Updated')
    AND coalesce(e.downloaded_name, dn.downloaded_name) IS NULL
  UNION ALL SELECT 'ledger_event', e.event_id, 'needs_log_name' FROM e LEFT JOIN dn ON dn.file_id = e.file_id
  WHERE e.action = 'status' AND e.file_status = 'Updated' AND coalesce(e.log_file_name, dn.log_file_name) IS NULL
)
SELECT DISTINCT source, row_id, rule FROM v
