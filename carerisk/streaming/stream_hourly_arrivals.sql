-- Raw readmission rows per arrival hour (UTC) and snapshot.
SELECT date_trunc('hour', received_at) AS window_start, snapshot_stamp, count(*) AS rows
FROM readmission_records
GROUP BY ALL
