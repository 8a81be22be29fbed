-- Files whose first delivery landed a day or more after the date in their path.
WITH f AS (
  SELECT file_name, min(received_at) AS first_received_at, CAST(count(DISTINCT received_at) AS BIGINT) AS deliveries
  FROM manifest_lines GROUP BY file_name
), d AS (
  SELECT file_name,
         CASE WHEN file_name LIKE 'inbound/labelled/%' THEN 'labelled'
              WHEN file_name LIKE 'inbound/unlabelled/%' THEN 'unlabelled' END AS kind,
         try_cast(regexp_extract(file_name, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS path_date,
         first_received_at, deliveries
  FROM f
)
SELECT file_name, kind, path_date, first_received_at, deliveries,
       CAST(date_diff('day', path_date, CAST(first_received_at AS DATE)) AS INTEGER) AS delay_days
FROM d
WHERE date_diff('day', path_date, CAST(first_received_at AS DATE)) >= 1
