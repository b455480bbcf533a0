-- Profile of every raw string column.
SELECT 'hospital_info' AS table_name, 'snapshot_stamp' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE snapshot_stamp IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(snapshot_stamp, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE snapshot_stamp <> trim(snapshot_stamp, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT snapshot_stamp) AS distinct_values,
       CAST(max(length(snapshot_stamp)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'facility_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE facility_id IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(facility_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE facility_id <> trim(facility_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT facility_id) AS distinct_values,
       CAST(max(length(facility_id)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'facility_name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE facility_name IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(facility_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE facility_name <> trim(facility_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT facility_name) AS distinct_values,
       CAST(max(length(facility_name)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'address' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE address IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(address, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE address <> trim(address, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT address) AS distinct_values,
       CAST(max(length(address)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'citytown' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE citytown IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(citytown, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE citytown <> trim(citytown, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT citytown) AS distinct_values,
       CAST(max(length(citytown)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'countyparish' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE countyparish IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(countyparish, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE countyparish <> trim(countyparish, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT countyparish) AS distinct_values,
       CAST(max(length(countyparish)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'state' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE state IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(state, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE state <> trim(state, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT state) AS distinct_values,
       CAST(max(length(state)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'zip_code' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE zip_code IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(zip_code, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE zip_code <> trim(zip_code, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT zip_code) AS distinct_values,
       CAST(max(length(zip_code)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'telephone_number' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE telephone_number IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(telephone_number, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE telephone_number <> trim(telephone_number, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT telephone_number) AS distinct_values,
       CAST(max(length(telephone_number)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'hospital_type' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE hospital_type IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(hospital_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE hospital_type <> trim(hospital_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT hospital_type) AS distinct_values,
       CAST(max(length(hospital_type)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'hospital_ownership' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE hospital_ownership IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(hospital_ownership, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE hospital_ownership <> trim(hospital_ownership, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT hospital_ownership) AS distinct_values,
       CAST(max(length(hospital_ownership)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'emergency_services' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE emergency_services IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(emergency_services, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE emergency_services <> trim(emergency_services, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT emergency_services) AS distinct_values,
       CAST(max(length(emergency_services)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'meets_criteria_for_birthing_friendly_designation' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE meets_criteria_for_birthing_friendly_designation IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(meets_criteria_for_birthing_friendly_designation, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE meets_criteria_for_birthing_friendly_designation <> trim(meets_criteria_for_birthing_friendly_designation, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT meets_criteria_for_birthing_friendly_designation) AS distinct_values,
       CAST(max(length(meets_criteria_for_birthing_friendly_designation)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'hospital_overall_rating' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE hospital_overall_rating IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(hospital_overall_rating, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE hospital_overall_rating <> trim(hospital_overall_rating, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT hospital_overall_rating) AS distinct_values,
       CAST(max(length(hospital_overall_rating)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'hospital_overall_rating_footnote' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE hospital_overall_rating_footnote IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(hospital_overall_rating_footnote, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE hospital_overall_rating_footnote <> trim(hospital_overall_rating_footnote, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT hospital_overall_rating_footnote) AS distinct_values,
       CAST(max(length(hospital_overall_rating_footnote)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'mortality_facility_measure_count' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE mortality_facility_measure_count IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(mortality_facility_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE mortality_facility_measure_count <> trim(mortality_facility_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT mortality_facility_measure_count) AS distinct_values,
       CAST(max(length(mortality_facility_measure_count)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'mortality_group_measure_count' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE mortality_group_measure_count IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(mortality_group_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE mortality_group_measure_count <> trim(mortality_group_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT mortality_group_measure_count) AS distinct_values,
       CAST(max(length(mortality_group_measure_count)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'mortality_count_better' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE mortality_count_better IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(mortality_count_better, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE mortality_count_better <> trim(mortality_count_better, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT mortality_count_better) AS distinct_values,
       CAST(max(length(mortality_count_better)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'mortality_count_no_different' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE mortality_count_no_different IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(mortality_count_no_different, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE mortality_count_no_different <> trim(mortality_count_no_different, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT mortality_count_no_different) AS distinct_values,
       CAST(max(length(mortality_count_no_different)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'mortality_count_worse' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE mortality_count_worse IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(mortality_count_worse, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE mortality_count_worse <> trim(mortality_count_worse, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT mortality_count_worse) AS distinct_values,
       CAST(max(length(mortality_count_worse)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'mortality_group_footnote' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE mortality_group_footnote IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(mortality_group_footnote, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE mortality_group_footnote <> trim(mortality_group_footnote, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT mortality_group_footnote) AS distinct_values,
       CAST(max(length(mortality_group_footnote)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'readmission_facility_measure_count' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE readmission_facility_measure_count IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(readmission_facility_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE readmission_facility_measure_count <> trim(readmission_facility_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT readmission_facility_measure_count) AS distinct_values,
       CAST(max(length(readmission_facility_measure_count)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'readmission_group_measure_count' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE readmission_group_measure_count IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(readmission_group_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE readmission_group_measure_count <> trim(readmission_group_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT readmission_group_measure_count) AS distinct_values,
       CAST(max(length(readmission_group_measure_count)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'readmission_count_better' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE readmission_count_better IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(readmission_count_better, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE readmission_count_better <> trim(readmission_count_better, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT readmission_count_better) AS distinct_values,
       CAST(max(length(readmission_count_better)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'readmission_count_no_different' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE readmission_count_no_different IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(readmission_count_no_different, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE readmission_count_no_different <> trim(readmission_count_no_different, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT readmission_count_no_different) AS distinct_values,
       CAST(max(length(readmission_count_no_different)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'readmission_count_worse' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE readmission_count_worse IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(readmission_count_worse, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE readmission_count_worse <> trim(readmission_count_worse, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT readmission_count_worse) AS distinct_values,
       CAST(max(length(readmission_count_worse)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'readmission_group_footnote' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE readmission_group_footnote IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(readmission_group_footnote, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE readmission_group_footnote <> trim(readmission_group_footnote, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT readmission_group_footnote) AS distinct_values,
       CAST(max(length(readmission_group_footnote)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'safety_facility_measure_count' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE safety_facility_measure_count IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(safety_facility_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE safety_facility_measure_count <> trim(safety_facility_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT safety_facility_measure_count) AS distinct_values,
       CAST(max(length(safety_facility_measure_count)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'safety_group_measure_count' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE safety_group_measure_count IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(safety_group_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE safety_group_measure_count <> trim(safety_group_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT safety_group_measure_count) AS distinct_values,
       CAST(max(length(safety_group_measure_count)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'safety_count_better' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE safety_count_better IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(safety_count_better, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE safety_count_better <> trim(safety_count_better, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT safety_count_better) AS distinct_values,
       CAST(max(length(safety_count_better)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'safety_count_no_different' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE safety_count_no_different IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(safety_count_no_different, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE safety_count_no_different <> trim(safety_count_no_different, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT safety_count_no_different) AS distinct_values,
       CAST(max(length(safety_count_no_different)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'safety_count_worse' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE safety_count_worse IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(safety_count_worse, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE safety_count_worse <> trim(safety_count_worse, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT safety_count_worse) AS distinct_values,
       CAST(max(length(safety_count_worse)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'safety_group_footnote' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE safety_group_footnote IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(safety_group_footnote, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE safety_group_footnote <> trim(safety_group_footnote, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT safety_group_footnote) AS distinct_values,
       CAST(max(length(safety_group_footnote)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'patient_experience_facility_measure_count' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE patient_experience_facility_measure_count IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(patient_experience_facility_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE patient_experience_facility_measure_count <> trim(patient_experience_facility_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT patient_experience_facility_measure_count) AS distinct_values,
       CAST(max(length(patient_experience_facility_measure_count)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'patient_experience_group_measure_count' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE patient_experience_group_measure_count IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(patient_experience_group_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE patient_experience_group_measure_count <> trim(patient_experience_group_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT patient_experience_group_measure_count) AS distinct_values,
       CAST(max(length(patient_experience_group_measure_count)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'patient_experience_count_better' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE patient_experience_count_better IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(patient_experience_count_better, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE patient_experience_count_better <> trim(patient_experience_count_better, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT patient_experience_count_better) AS distinct_values,
       CAST(max(length(patient_experience_count_better)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'patient_experience_count_no_different' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE patient_experience_count_no_different IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(patient_experience_count_no_different, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE patient_experience_count_no_different <> trim(patient_experience_count_no_different, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT patient_experience_count_no_different) AS distinct_values,
       CAST(max(length(patient_experience_count_no_different)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'patient_experience_count_worse' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE patient_experience_count_worse IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(patient_experience_count_worse, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE patient_experience_count_worse <> trim(patient_experience_count_worse, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT patient_experience_count_worse) AS distinct_values,
       CAST(max(length(patient_experience_count_worse)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'patient_experience_group_footnote' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE patient_experience_group_footnote IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(patient_experience_group_footnote, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE patient_experience_group_footnote <> trim(patient_experience_group_footnote, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT patient_experience_group_footnote) AS distinct_values,
       CAST(max(length(patient_experience_group_footnote)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'timely_effective_facility_measure_count' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE timely_effective_facility_measure_count IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(timely_effective_facility_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE timely_effective_facility_measure_count <> trim(timely_effective_facility_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT timely_effective_facility_measure_count) AS distinct_values,
       CAST(max(length(timely_effective_facility_measure_count)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'timely_effective_group_measure_count' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE timely_effective_group_measure_count IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(timely_effective_group_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE timely_effective_group_measure_count <> trim(timely_effective_group_measure_count, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT timely_effective_group_measure_count) AS distinct_values,
       CAST(max(length(timely_effective_group_measure_count)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'timely_effective_count_better' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE timely_effective_count_better IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(timely_effective_count_better, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE timely_effective_count_better <> trim(timely_effective_count_better, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT timely_effective_count_better) AS distinct_values,
       CAST(max(length(timely_effective_count_better)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'timely_effective_count_no_different' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE timely_effective_count_no_different IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(timely_effective_count_no_different, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE timely_effective_count_no_different <> trim(timely_effective_count_no_different, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT timely_effective_count_no_different) AS distinct_values,
       CAST(max(length(timely_effective_count_no_different)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'timely_effective_count_worse' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE timely_effective_count_worse IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(timely_effective_count_worse, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE timely_effective_count_worse <> trim(timely_effective_count_worse, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT timely_effective_count_worse) AS distinct_values,
       CAST(max(length(timely_effective_count_worse)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'hospital_info' AS table_name, 'timely_effective_group_footnote' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE timely_effective_group_footnote IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(timely_effective_group_footnote, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE timely_effective_group_footnote <> trim(timely_effective_group_footnote, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT timely_effective_group_footnote) AS distinct_values,
       CAST(max(length(timely_effective_group_footnote)) AS INTEGER) AS max_length
FROM hospital_info
UNION ALL
SELECT 'readmission_records' AS table_name, 'snapshot_stamp' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE snapshot_stamp IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(snapshot_stamp, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE snapshot_stamp <> trim(snapshot_stamp, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT snapshot_stamp) AS distinct_values,
       CAST(max(length(snapshot_stamp)) AS INTEGER) AS max_length
FROM readmission_records
UNION ALL
SELECT 'readmission_records' AS table_name, 'facility_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE facility_id IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(facility_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE facility_id <> trim(facility_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT facility_id) AS distinct_values,
       CAST(max(length(facility_id)) AS INTEGER) AS max_length
FROM readmission_records
UNION ALL
SELECT 'readmission_records' AS table_name, 'facility_name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE facility_name IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(facility_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE facility_name <> trim(facility_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT facility_name) AS distinct_values,
       CAST(max(length(facility_name)) AS INTEGER) AS max_length
FROM readmission_records
UNION ALL
SELECT 'readmission_records' AS table_name, 'state' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE state IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(state, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE state <> trim(state, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT state) AS distinct_values,
       CAST(max(length(state)) AS INTEGER) AS max_length
FROM readmission_records
UNION ALL
SELECT 'readmission_records' AS table_name, 'measure_name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE measure_name IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(measure_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE measure_name <> trim(measure_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT measure_name) AS distinct_values,
       CAST(max(length(measure_name)) AS INTEGER) AS max_length
FROM readmission_records
UNION ALL
SELECT 'readmission_records' AS table_name, 'number_of_discharges' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE number_of_discharges IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(number_of_discharges, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE number_of_discharges <> trim(number_of_discharges, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT number_of_discharges) AS distinct_values,
       CAST(max(length(number_of_discharges)) AS INTEGER) AS max_length
FROM readmission_records
UNION ALL
SELECT 'readmission_records' AS table_name, 'footnote' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE footnote IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(footnote, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE footnote <> trim(footnote, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT footnote) AS distinct_values,
       CAST(max(length(footnote)) AS INTEGER) AS max_length
FROM readmission_records
UNION ALL
SELECT 'readmission_records' AS table_name, 'excess_readmission_ratio' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE excess_readmission_ratio IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(excess_readmission_ratio, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE excess_readmission_ratio <> trim(excess_readmission_ratio, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT excess_readmission_ratio) AS distinct_values,
       CAST(max(length(excess_readmission_ratio)) AS INTEGER) AS max_length
FROM readmission_records
UNION ALL
SELECT 'readmission_records' AS table_name, 'predicted_readmission_rate' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE predicted_readmission_rate IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(predicted_readmission_rate, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE predicted_readmission_rate <> trim(predicted_readmission_rate, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT predicted_readmission_rate) AS distinct_values,
       CAST(max(length(predicted_readmission_rate)) AS INTEGER) AS max_length
FROM readmission_records
UNION ALL
SELECT 'readmission_records' AS table_name, 'expected_readmission_rate' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE expected_readmission_rate IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(expected_readmission_rate, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE expected_readmission_rate <> trim(expected_readmission_rate, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT expected_readmission_rate) AS distinct_values,
       CAST(max(length(expected_readmission_rate)) AS INTEGER) AS max_length
FROM readmission_records
UNION ALL
SELECT 'readmission_records' AS table_name, 'number_of_readmissions' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE number_of_readmissions IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(number_of_readmissions, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE number_of_readmissions <> trim(number_of_readmissions, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT number_of_readmissions) AS distinct_values,
       CAST(max(length(number_of_readmissions)) AS INTEGER) AS max_length
FROM readmission_records
UNION ALL
SELECT 'readmission_records' AS table_name, 'start_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE start_date IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(start_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE start_date <> trim(start_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT start_date) AS distinct_values,
       CAST(max(length(start_date)) AS INTEGER) AS max_length
FROM readmission_records
UNION ALL
SELECT 'readmission_records' AS table_name, 'end_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE end_date IS NULL) AS null_values,
       count(*) FILTER (WHERE upper(trim(end_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('', 'NOT AVAILABLE', 'N/A', 'TOO FEW TO REPORT')) AS marker_values,
       count(*) FILTER (WHERE end_date <> trim(end_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS padded_values,
       count(DISTINCT end_date) AS distinct_values,
       CAST(max(length(end_date)) AS INTEGER) AS max_length
FROM readmission_records
