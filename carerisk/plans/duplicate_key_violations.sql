-- Star keys that chosen rows would fill with two or more different rows.
SELECT 'hospital_info' AS table_name, facility_id, CAST(NULL AS VARCHAR) AS measure_name,
       CAST(NULL AS VARCHAR) AS start_date, count(*) AS distinct_rows
FROM hi_chosen GROUP BY facility_id HAVING count(*) >= 2
UNION ALL
SELECT 'readmission_records', facility_id, measure_name, start_date, count(*)
FROM rr_chosen GROUP BY facility_id, measure_name, start_date HAVING count(*) >= 2
