-- How late raw rows land after their snapshot run.
WITH d AS (
    SELECT 'hospital_info' AS table_name, snapshot_stamp,
           epoch_us(received_at) - epoch_us(strptime(snapshot_stamp, '%Y%m%d_%H%M%S')) AS us
    FROM hospital_info
    UNION ALL
    SELECT 'readmission_records', snapshot_stamp,
           epoch_us(received_at) - epoch_us(strptime(snapshot_stamp, '%Y%m%d_%H%M%S'))
    FROM readmission_records
)
SELECT table_name, snapshot_stamp, count(*) AS rows,
       count(*) FILTER (WHERE us > 86400000000) AS late_rows,
       count(*) FILTER (WHERE us > 120 * 86400000000) AS very_late_rows,
       CAST(floor(max(us) / 1000000) AS BIGINT) AS max_delay_seconds,
       count(*) FILTER (WHERE us < 0) AS early_rows
FROM d GROUP BY table_name, snapshot_stamp
