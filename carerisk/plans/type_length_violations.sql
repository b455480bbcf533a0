-- Every chosen raw value that does not fit its typed star column (raw value reported).
WITH hi_raw AS (SELECT DISTINCT * EXCLUDE (received_at), CASE WHEN upper(trim(facility_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(facility_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS k FROM hospital_info),
hi_raw_chosen AS (SELECT d.* FROM hi_raw d JOIN (SELECT k, max(snapshot_stamp) AS s FROM hi_raw GROUP BY k) l
                  ON d.k IS NOT DISTINCT FROM l.k AND d.snapshot_stamp = l.s),
rr_raw AS (SELECT DISTINCT * EXCLUDE (received_at), CASE WHEN upper(trim(facility_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT') THEN NULL ELSE trim(facility_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS k FROM readmission_records),
rr_raw_chosen AS (SELECT d.* FROM rr_raw d JOIN (SELECT k, max(snapshot_stamp) AS s FROM rr_raw GROUP BY k) l
                  ON d.k IS NOT DISTINCT FROM l.k AND d.snapshot_stamp = l.s)
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'facility_id' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN length(v) > 10 THEN 'too_long' END AS reason
      FROM (SELECT k, snapshot_stamp, facility_id AS raw, CASE WHEN upper(trim(facility_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(facility_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'citytown' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN length(v) > 100 THEN 'too_long' END AS reason
      FROM (SELECT k, snapshot_stamp, citytown AS raw, CASE WHEN upper(trim(citytown, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(citytown, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'countyparish' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN length(v) > 100 THEN 'too_long' END AS reason
      FROM (SELECT k, snapshot_stamp, countyparish AS raw, CASE WHEN upper(trim(countyparish, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(countyparish, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'state' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN length(v) > 2 THEN 'too_long' WHEN NOT regexp_full_match(v, '[A-Za-z]{2}') THEN 'unparsable' END AS reason
      FROM (SELECT k, snapshot_stamp, state AS raw, CASE WHEN upper(trim(state, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(state, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'zip_code' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN length(v) > 10 THEN 'too_long' END AS reason
      FROM (SELECT k, snapshot_stamp, zip_code AS raw, CASE WHEN upper(trim(zip_code, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(zip_code, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'telephone_number' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN length(v) > 20 THEN 'too_long' END AS reason
      FROM (SELECT k, snapshot_stamp, telephone_number AS raw, CASE WHEN upper(trim(telephone_number, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(telephone_number, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'hospital_type' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN length(v) > 100 THEN 'too_long' END AS reason
      FROM (SELECT k, snapshot_stamp, hospital_type AS raw, CASE WHEN upper(trim(hospital_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(hospital_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'hospital_ownership' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN length(v) > 100 THEN 'too_long' END AS reason
      FROM (SELECT k, snapshot_stamp, hospital_ownership AS raw, CASE WHEN upper(trim(hospital_ownership, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(hospital_ownership, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'emergency_services' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN upper(v) NOT IN ('YES', 'NO') THEN 'unparsable' END AS reason
      FROM (SELECT k, snapshot_stamp, emergency_services AS raw, CASE WHEN upper(trim(emergency_services, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(emergency_services, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'hospital_overall_rating' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 1 AND 5, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, hospital_overall_rating AS raw, CASE WHEN upper(trim(hospital_overall_rating, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(hospital_overall_rating, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'meets_criteria_for_birthing_friendly_designation' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN length(v) > 10 THEN 'too_long' END AS reason
      FROM (SELECT k, snapshot_stamp, meets_criteria_for_birthing_friendly_designation AS raw, CASE WHEN upper(trim(meets_criteria_for_birthing_friendly_designation, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(meets_criteria_for_birthing_friendly_designation, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'mortality_facility_measure_count' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, mortality_facility_measure_count AS raw, CASE WHEN upper(trim(mortality_facility_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(mortality_facility_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'mortality_group_measure_count' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, mortality_group_measure_count AS raw, CASE WHEN upper(trim(mortality_group_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(mortality_group_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'mortality_count_better' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, mortality_count_better AS raw, CASE WHEN upper(trim(mortality_count_better, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(mortality_count_better, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'mortality_count_no_different' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, mortality_count_no_different AS raw, CASE WHEN upper(trim(mortality_count_no_different, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(mortality_count_no_different, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'mortality_count_worse' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, mortality_count_worse AS raw, CASE WHEN upper(trim(mortality_count_worse, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(mortality_count_worse, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'readmission_facility_measure_count' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, readmission_facility_measure_count AS raw, CASE WHEN upper(trim(readmission_facility_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(readmission_facility_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'readmission_group_measure_count' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, readmission_group_measure_count AS raw, CASE WHEN upper(trim(readmission_group_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(readmission_group_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'readmission_count_better' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, readmission_count_better AS raw, CASE WHEN upper(trim(readmission_count_better, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(readmission_count_better, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'readmission_count_no_different' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, readmission_count_no_different AS raw, CASE WHEN upper(trim(readmission_count_no_different, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(readmission_count_no_different, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'readmission_count_worse' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, readmission_count_worse AS raw, CASE WHEN upper(trim(readmission_count_worse, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(readmission_count_worse, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'safety_facility_measure_count' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, safety_facility_measure_count AS raw, CASE WHEN upper(trim(safety_facility_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(safety_facility_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'safety_group_measure_count' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, safety_group_measure_count AS raw, CASE WHEN upper(trim(safety_group_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(safety_group_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'safety_count_better' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, safety_count_better AS raw, CASE WHEN upper(trim(safety_count_better, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(safety_count_better, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'safety_count_no_different' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, safety_count_no_different AS raw, CASE WHEN upper(trim(safety_count_no_different, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(safety_count_no_different, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'safety_count_worse' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, safety_count_worse AS raw, CASE WHEN upper(trim(safety_count_worse, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(safety_count_worse, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'patient_experience_facility_measure_count' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, patient_experience_facility_measure_count AS raw, CASE WHEN upper(trim(patient_experience_facility_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(patient_experience_facility_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'patient_experience_group_measure_count' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, patient_experience_group_measure_count AS raw, CASE WHEN upper(trim(patient_experience_group_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(patient_experience_group_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'patient_experience_count_better' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, patient_experience_count_better AS raw, CASE WHEN upper(trim(patient_experience_count_better, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(patient_experience_count_better, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'patient_experience_count_no_different' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, patient_experience_count_no_different AS raw, CASE WHEN upper(trim(patient_experience_count_no_different, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(patient_experience_count_no_different, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'patient_experience_count_worse' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, patient_experience_count_worse AS raw, CASE WHEN upper(trim(patient_experience_count_worse, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(patient_experience_count_worse, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'timely_effective_facility_measure_count' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, timely_effective_facility_measure_count AS raw, CASE WHEN upper(trim(timely_effective_facility_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(timely_effective_facility_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'timely_effective_group_measure_count' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, timely_effective_group_measure_count AS raw, CASE WHEN upper(trim(timely_effective_group_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(timely_effective_group_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'timely_effective_count_better' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, timely_effective_count_better AS raw, CASE WHEN upper(trim(timely_effective_count_better, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(timely_effective_count_better, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'timely_effective_count_no_different' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, timely_effective_count_no_different AS raw, CASE WHEN upper(trim(timely_effective_count_no_different, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(timely_effective_count_no_different, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'hospital_info' AS table_name, k AS facility_id, snapshot_stamp, 'timely_effective_count_worse' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, timely_effective_count_worse AS raw, CASE WHEN upper(trim(timely_effective_count_worse, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL ELSE trim(timely_effective_count_worse, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM hi_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'readmission_records' AS table_name, k AS facility_id, snapshot_stamp, 'facility_id' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN length(v) > 10 THEN 'too_long' END AS reason
      FROM (SELECT k, snapshot_stamp, facility_id AS raw, CASE WHEN upper(trim(facility_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT') THEN NULL ELSE trim(facility_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM rr_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'readmission_records' AS table_name, k AS facility_id, snapshot_stamp, 'state' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN length(v) > 2 THEN 'too_long' END AS reason
      FROM (SELECT k, snapshot_stamp, state AS raw, upper(CASE WHEN upper(trim(state, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT') THEN NULL ELSE trim(state, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END) AS v FROM rr_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'readmission_records' AS table_name, k AS facility_id, snapshot_stamp, 'measure_name' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN length(v) > 100 THEN 'too_long' END AS reason
      FROM (SELECT k, snapshot_stamp, measure_name AS raw, upper(CASE WHEN upper(trim(measure_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT') THEN NULL ELSE trim(measure_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END) AS v FROM rr_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'readmission_records' AS table_name, k AS facility_id, snapshot_stamp, 'excess_readmission_ratio' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'unparsable' WHEN TRY_CAST(v AS DECIMAL(6,4)) IS NULL THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, excess_readmission_ratio AS raw, CASE WHEN upper(trim(excess_readmission_ratio, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT') THEN NULL ELSE trim(excess_readmission_ratio, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM rr_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'readmission_records' AS table_name, k AS facility_id, snapshot_stamp, 'predicted_readmission_rate' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'unparsable' WHEN TRY_CAST(v AS DECIMAL(6,4)) IS NULL THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, predicted_readmission_rate AS raw, CASE WHEN upper(trim(predicted_readmission_rate, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT') THEN NULL ELSE trim(predicted_readmission_rate, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM rr_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'readmission_records' AS table_name, k AS facility_id, snapshot_stamp, 'expected_readmission_rate' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'unparsable' WHEN TRY_CAST(v AS DECIMAL(6,4)) IS NULL THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, expected_readmission_rate AS raw, CASE WHEN upper(trim(expected_readmission_rate, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT') THEN NULL ELSE trim(expected_readmission_rate, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM rr_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'readmission_records' AS table_name, k AS facility_id, snapshot_stamp, 'number_of_discharges' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, number_of_discharges AS raw, CASE WHEN upper(trim(number_of_discharges, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT') THEN NULL ELSE trim(number_of_discharges, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM rr_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'readmission_records' AS table_name, k AS facility_id, snapshot_stamp, 'number_of_readmissions' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT regexp_full_match(v, '[+-]?[0-9]+') THEN 'unparsable' WHEN NOT coalesce(TRY_CAST(v AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647, false) THEN 'out_of_range' END AS reason
      FROM (SELECT k, snapshot_stamp, number_of_readmissions AS raw, CASE WHEN upper(trim(number_of_readmissions, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT') THEN NULL ELSE trim(number_of_readmissions, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM rr_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'readmission_records' AS table_name, k AS facility_id, snapshot_stamp, 'start_date' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT (regexp_full_match(v, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(v, '%m/%d/%Y') IS NOT NULL) THEN 'unparsable' END AS reason
      FROM (SELECT k, snapshot_stamp, start_date AS raw, CASE WHEN upper(trim(start_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT') THEN NULL ELSE trim(start_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM rr_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
UNION ALL
SELECT 'readmission_records' AS table_name, k AS facility_id, snapshot_stamp, 'end_date' AS column_name, raw AS value, reason
FROM (SELECT k, snapshot_stamp, raw, CASE WHEN NOT (regexp_full_match(v, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(v, '%m/%d/%Y') IS NOT NULL) THEN 'unparsable' END AS reason
      FROM (SELECT k, snapshot_stamp, end_date AS raw, CASE WHEN upper(trim(end_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT') THEN NULL ELSE trim(end_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS v FROM rr_raw_chosen) x WHERE v IS NOT NULL) y
WHERE reason IS NOT NULL
