-- Chosen rows lacking a required value, one row per missing column.
WITH hc AS (SELECT * FROM hi_chosen), rc AS (SELECT * FROM rr_chosen)
SELECT 'hospital_info' AS table_name, facility_id, snapshot_stamp, 'facility_id' AS column_name FROM hc WHERE facility_id IS NULL
UNION ALL SELECT 'hospital_info', facility_id, snapshot_stamp, 'facility_name' FROM hc WHERE facility_name IS NULL
UNION ALL SELECT 'readmission_records', facility_id, snapshot_stamp, 'facility_id' FROM rc WHERE facility_id IS NULL
UNION ALL SELECT 'readmission_records', facility_id, snapshot_stamp, 'measure_name' FROM rc WHERE measure_name IS NULL
UNION ALL SELECT 'readmission_records', facility_id, snapshot_stamp, 'start_date' FROM rc WHERE start_date IS NULL
