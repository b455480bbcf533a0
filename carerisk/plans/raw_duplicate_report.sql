-- Per raw table and snapshot: rows, distinct rows (arrival time ignored), repeats, conflicting keys.
WITH hi AS (SELECT DISTINCT * EXCLUDE (received_at) FROM hospital_info),
rr AS (SELECT DISTINCT * EXCLUDE (received_at) FROM readmission_records),
hk AS (SELECT snapshot_stamp, count(*) AS n FROM hi GROUP BY snapshot_stamp, trim(facility_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))),
rk AS (SELECT snapshot_stamp, count(*) AS n FROM rr
       GROUP BY snapshot_stamp, trim(facility_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)),
                upper(trim(measure_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))),
                trim(start_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))
SELECT 'hospital_info' AS table_name, t.snapshot_stamp, t.rows, k.distinct_rows, t.rows - k.distinct_rows AS repeated_rows,
       k.conflicting_keys
FROM (SELECT snapshot_stamp, count(*) AS rows FROM hospital_info GROUP BY 1) t
JOIN (SELECT snapshot_stamp, CAST(sum(n) AS BIGINT) AS distinct_rows, count(*) FILTER (WHERE n > 1) AS conflicting_keys
      FROM hk GROUP BY 1) k ON k.snapshot_stamp = t.snapshot_stamp
UNION ALL
SELECT 'readmission_records', t.snapshot_stamp, t.rows, k.distinct_rows, t.rows - k.distinct_rows, k.conflicting_keys
FROM (SELECT snapshot_stamp, count(*) AS rows FROM readmission_records GROUP BY 1) t
JOIN (SELECT snapshot_stamp, CAST(sum(n) AS BIGINT) AS distinct_rows, count(*) FILTER (WHERE n > 1) AS conflicting_keys
      FROM rk GROUP BY 1) k ON k.snapshot_stamp = t.snapshot_stamp
