-- Retention at 2026-01-10 00:00 UTC: archive rows unchanged for more than 1,080 days.
WITH x AS (
  SELECT *, coalesce(file_status <> 'Archived'
                     AND modify_dt < TIMESTAMPTZ '2026-01-10 00:00:00+00' - INTERVAL 1080 DAY, false) AS changed
  FROM delivery_file
)
SELECT file_id, CASE WHEN changed THEN 'Archived' ELSE file_status END AS file_status,
       CASE WHEN changed THEN TIMESTAMPTZ '2026-01-10 00:00:00+00' ELSE modify_dt END AS modify_dt, changed
FROM x
