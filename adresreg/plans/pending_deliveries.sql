-- The oldest registered or downloaded delivery.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY modify_dt, downloaded_name ASC NULLS LAST, file_id)::INTEGER AS rank,
         file_id, update_url, file_status, modify_dt, downloaded_name
  FROM delivery_file WHERE file_status IN ('Registered', 'Downloaded')
) WHERE rank <= 1
