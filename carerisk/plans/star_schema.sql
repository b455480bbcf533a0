-- DuckDB statement of the star-schema load, used as an independent check of
-- the Spark load.  These are common table expressions over the raw tables
-- hospital_info and readmission_records; they define dim_hospital (without
-- loaded_at), fact_measure_summary and fact_readmission_detail.
hi_clean AS (
    SELECT snapshot_stamp,
           CASE WHEN upper(trim(COLUMNS(* EXCLUDE (snapshot_stamp, received_at)), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))
                     IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL
                ELSE trim(COLUMNS(* EXCLUDE (snapshot_stamp, received_at)), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END
    FROM hospital_info
),
hi_distinct AS (SELECT *, count(*) AS raw_rows FROM hi_clean GROUP BY ALL),
hi_latest AS (SELECT facility_id, max(snapshot_stamp) AS snapshot_stamp FROM hi_distinct GROUP BY facility_id),
hi_chosen AS (
    SELECT d.*, count(*) OVER (PARTITION BY d.facility_id) AS key_rows
    FROM hi_distinct d
    JOIN hi_latest l ON d.facility_id IS NOT DISTINCT FROM l.facility_id AND d.snapshot_stamp = l.snapshot_stamp
),
hi_accepted AS (
    SELECT * FROM hi_chosen
    WHERE facility_id IS NOT NULL AND length(facility_id) <= 10 AND key_rows = 1 AND facility_name IS NOT NULL
      AND (citytown IS NULL OR length(citytown) <= 100)
      AND (countyparish IS NULL OR length(countyparish) <= 100)
      AND (state IS NULL OR (length(state) <= 2 AND regexp_full_match(state, '[A-Za-z]{2}')))
      AND (zip_code IS NULL OR length(zip_code) <= 10)
      AND (telephone_number IS NULL OR length(telephone_number) <= 20)
      AND (hospital_type IS NULL OR length(hospital_type) <= 100)
      AND (hospital_ownership IS NULL OR length(hospital_ownership) <= 100)
      AND (meets_criteria_for_birthing_friendly_designation IS NULL
           OR length(meets_criteria_for_birthing_friendly_designation) <= 10)
      AND (emergency_services IS NULL OR upper(emergency_services) IN ('YES', 'NO'))
      AND (hospital_overall_rating IS NULL
           OR (regexp_full_match(hospital_overall_rating, '[+-]?[0-9]+')
               AND TRY_CAST(hospital_overall_rating AS DECIMAL(38,0)) BETWEEN 1 AND 5))
),
dim_hospital AS (
    SELECT facility_id, facility_name, address, citytown, countyparish, upper(state) AS state, zip_code,
           telephone_number, hospital_type, hospital_ownership,
           CASE upper(emergency_services) WHEN 'YES' THEN true WHEN 'NO' THEN false END AS emergency_services,
           CAST(CAST(hospital_overall_rating AS DECIMAL(38,0)) AS SMALLINT) AS hospital_overall_rating,
           hospital_overall_rating_footnote, meets_criteria_for_birthing_friendly_designation
    FROM hi_accepted
),
ms_text AS (
    SELECT facility_id, 'mortality' AS measure_group, mortality_facility_measure_count AS facility_measure_count,
           mortality_group_measure_count AS group_measure_count, mortality_count_better AS count_better,
           mortality_count_no_different AS count_no_different, mortality_count_worse AS count_worse,
           mortality_group_footnote AS group_footnote
    FROM hi_accepted
    UNION ALL
    SELECT facility_id, 'readmission', readmission_facility_measure_count, readmission_group_measure_count,
           readmission_count_better, readmission_count_no_different, readmission_count_worse,
           readmission_group_footnote
    FROM hi_accepted
    UNION ALL
    SELECT facility_id, 'safety', safety_facility_measure_count, safety_group_measure_count,
           safety_count_better, safety_count_no_different, safety_count_worse, safety_group_footnote
    FROM hi_accepted
    UNION ALL
    SELECT facility_id, 'patient_experience', patient_experience_facility_measure_count,
           patient_experience_group_measure_count, patient_experience_count_better,
           patient_experience_count_no_different, patient_experience_count_worse,
           patient_experience_group_footnote
    FROM hi_accepted
    UNION ALL
    SELECT facility_id, 'timely_effective', timely_effective_facility_measure_count,
           timely_effective_group_measure_count, timely_effective_count_better,
           timely_effective_count_no_different, timely_effective_count_worse, timely_effective_group_footnote
    FROM hi_accepted
),
ms_accepted AS (
    SELECT * FROM ms_text
    WHERE NOT (facility_measure_count IS NULL AND count_better IS NULL AND count_no_different IS NULL
               AND count_worse IS NULL AND group_footnote IS NULL)
      AND (facility_measure_count IS NULL OR (regexp_full_match(facility_measure_count, '[+-]?[0-9]+')
           AND TRY_CAST(facility_measure_count AS DECIMAL(38,0)) BETWEEN 0 AND 32767))
      AND (group_measure_count IS NULL OR (regexp_full_match(group_measure_count, '[+-]?[0-9]+')
           AND TRY_CAST(group_measure_count AS DECIMAL(38,0)) BETWEEN 0 AND 32767))
      AND (count_better IS NULL OR (regexp_full_match(count_better, '[+-]?[0-9]+')
           AND TRY_CAST(count_better AS DECIMAL(38,0)) BETWEEN 0 AND 32767))
      AND (count_no_different IS NULL OR (regexp_full_match(count_no_different, '[+-]?[0-9]+')
           AND TRY_CAST(count_no_different AS DECIMAL(38,0)) BETWEEN 0 AND 32767))
      AND (count_worse IS NULL OR (regexp_full_match(count_worse, '[+-]?[0-9]+')
           AND TRY_CAST(count_worse AS DECIMAL(38,0)) BETWEEN 0 AND 32767))
),
fact_measure_summary AS (
    SELECT facility_id, measure_group,
           CAST(CAST(facility_measure_count AS DECIMAL(38,0)) AS SMALLINT) AS facility_measure_count,
           CAST(CAST(group_measure_count AS DECIMAL(38,0)) AS SMALLINT) AS group_measure_count,
           CAST(CAST(count_better AS DECIMAL(38,0)) AS SMALLINT) AS count_better,
           CAST(CAST(count_no_different AS DECIMAL(38,0)) AS SMALLINT) AS count_no_different,
           CAST(CAST(count_worse AS DECIMAL(38,0)) AS SMALLINT) AS count_worse,
           group_footnote
    FROM ms_accepted
),
rr_clean0 AS (
    SELECT snapshot_stamp,
           CASE WHEN upper(trim(COLUMNS(* EXCLUDE (snapshot_stamp, received_at)), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))
                     IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT') THEN NULL
                ELSE trim(COLUMNS(* EXCLUDE (snapshot_stamp, received_at)), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END
    FROM readmission_records
),
rr_clean AS (SELECT * REPLACE (upper(measure_name) AS measure_name, upper(state) AS state) FROM rr_clean0),
rr_distinct AS (SELECT *, count(*) AS raw_rows FROM rr_clean GROUP BY ALL),
rr_latest AS (SELECT facility_id, max(snapshot_stamp) AS snapshot_stamp FROM rr_distinct GROUP BY facility_id),
rr_chosen AS (
    SELECT d.*, count(*) OVER (PARTITION BY d.facility_id, d.measure_name, d.start_date) AS rows_per_key
    FROM rr_distinct d
    JOIN rr_latest l ON d.facility_id IS NOT DISTINCT FROM l.facility_id AND d.snapshot_stamp = l.snapshot_stamp
),
rr_accepted AS (
    SELECT * FROM rr_chosen
    WHERE measure_name IS NOT NULL AND start_date IS NOT NULL AND rows_per_key = 1
      AND facility_id IN (SELECT facility_id FROM dim_hospital)
      AND length(facility_id) <= 10 AND length(measure_name) <= 100
      AND (state IS NULL OR length(state) <= 2)
      AND (excess_readmission_ratio IS NULL OR (regexp_full_match(excess_readmission_ratio, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
           AND TRY_CAST(excess_readmission_ratio AS DECIMAL(6,4)) IS NOT NULL))
      AND (predicted_readmission_rate IS NULL OR (regexp_full_match(predicted_readmission_rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
           AND TRY_CAST(predicted_readmission_rate AS DECIMAL(6,4)) IS NOT NULL))
      AND (expected_readmission_rate IS NULL OR (regexp_full_match(expected_readmission_rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
           AND TRY_CAST(expected_readmission_rate AS DECIMAL(6,4)) IS NOT NULL))
      AND (number_of_discharges IS NULL OR (regexp_full_match(number_of_discharges, '[+-]?[0-9]+')
           AND TRY_CAST(number_of_discharges AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647))
      AND (number_of_readmissions IS NULL OR (regexp_full_match(number_of_readmissions, '[+-]?[0-9]+')
           AND TRY_CAST(number_of_readmissions AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647))
      AND regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND try_strptime(start_date, '%m/%d/%Y') IS NOT NULL
      AND (end_date IS NULL OR (regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           AND try_strptime(end_date, '%m/%d/%Y') IS NOT NULL))
),
fact_readmission_detail AS (
    SELECT facility_id, measure_name, state,
           CAST(excess_readmission_ratio AS DECIMAL(6,4)) AS excess_readmission_ratio,
           CAST(predicted_readmission_rate AS DECIMAL(6,4)) AS predicted_readmission_rate,
           CAST(expected_readmission_rate AS DECIMAL(6,4)) AS expected_readmission_rate,
           CAST(CAST(number_of_discharges AS DECIMAL(38,0)) AS INTEGER) AS number_of_discharges,
           CAST(CAST(number_of_readmissions AS DECIMAL(38,0)) AS INTEGER) AS number_of_readmissions,
           CAST(strptime(start_date, '%m/%d/%Y') AS DATE) AS start_date,
           CAST(strptime(end_date, '%m/%d/%Y') AS DATE) AS end_date,
           footnote
    FROM rr_accepted
)
