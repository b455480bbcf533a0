-- Rows and facilities rejected by the star load, per table and reason.
WITH q AS (
    SELECT 'dim_hospital' AS table_name, facility_id,
           CASE WHEN facility_id IS NULL THEN 'missing facility_id'
                WHEN length(facility_id) > 10 THEN 'facility_id too_long'
                WHEN key_rows > 1 THEN 'conflicting rows in snapshot'
                WHEN facility_name IS NULL THEN 'missing facility_name'
                ELSE nullif(concat_ws('; ', CASE WHEN facility_id IS NULL THEN NULL WHEN length(facility_id) > 10 THEN 'facility_id too_long' END, CASE WHEN citytown IS NULL THEN NULL WHEN length(citytown) > 100 THEN 'citytown too_long' END, CASE WHEN countyparish IS NULL THEN NULL WHEN length(countyparish) > 100 THEN 'countyparish too_long' END, CASE WHEN state IS NULL THEN NULL WHEN length(state) > 2 THEN 'state too_long' WHEN NOT regexp_full_match(state, '[A-Za-z]{2}') THEN 'state unparsable' END, CASE WHEN zip_code IS NULL THEN NULL WHEN length(zip_code) > 10 THEN 'zip_code too_long' END, CASE WHEN telephone_number IS NULL THEN NULL WHEN length(telephone_number) > 20 THEN 'telephone_number too_long' END, CASE WHEN hospital_type IS NULL THEN NULL WHEN length(hospital_type) > 100 THEN 'hospital_type too_long' END, CASE WHEN hospital_ownership IS NULL THEN NULL WHEN length(hospital_ownership) > 100 THEN 'hospital_ownership too_long' END, CASE WHEN emergency_services IS NULL THEN NULL WHEN upper(emergency_services) NOT IN ('YES', 'NO') THEN 'emergency_services unparsable' END, CASE WHEN hospital_overall_rating IS NULL THEN NULL WHEN NOT regexp_full_match(hospital_overall_rating, '[+-]?[0-9]+') THEN 'hospital_overall_rating unparsable' WHEN NOT coalesce(TRY_CAST(hospital_overall_rating AS DECIMAL(38,0)) BETWEEN 1 AND 5, false) THEN 'hospital_overall_rating out_of_range' END, CASE WHEN meets_criteria_for_birthing_friendly_designation IS NULL THEN NULL WHEN length(meets_criteria_for_birthing_friendly_designation) > 10 THEN 'meets_criteria_for_birthing_friendly_designation too_long' END), '') END AS reason
    FROM hi_chosen
    UNION ALL
    SELECT 'fact_measure_summary', facility_id, nullif(concat_ws('; ', CASE WHEN facility_measure_count IS NOT NULL AND NOT coalesce(regexp_full_match(facility_measure_count, '[+-]?[0-9]+') AND TRY_CAST(facility_measure_count AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'facility_measure_count not a count' END, CASE WHEN group_measure_count IS NOT NULL AND NOT coalesce(regexp_full_match(group_measure_count, '[+-]?[0-9]+') AND TRY_CAST(group_measure_count AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'group_measure_count not a count' END, CASE WHEN count_better IS NOT NULL AND NOT coalesce(regexp_full_match(count_better, '[+-]?[0-9]+') AND TRY_CAST(count_better AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'count_better not a count' END, CASE WHEN count_no_different IS NOT NULL AND NOT coalesce(regexp_full_match(count_no_different, '[+-]?[0-9]+') AND TRY_CAST(count_no_different AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'count_no_different not a count' END, CASE WHEN count_worse IS NOT NULL AND NOT coalesce(regexp_full_match(count_worse, '[+-]?[0-9]+') AND TRY_CAST(count_worse AS DECIMAL(38,0)) BETWEEN 0 AND 32767, false) THEN 'count_worse not a count' END), '')
    FROM ms_text
    WHERE NOT (facility_measure_count IS NULL AND count_better IS NULL AND count_no_different IS NULL
               AND count_worse IS NULL AND group_footnote IS NULL)
    UNION ALL
    SELECT 'fact_readmission_detail', facility_id,
           CASE WHEN measure_name IS NULL THEN 'missing measure_name'
                WHEN start_date IS NULL THEN 'missing start_date'
                WHEN nullif(concat_ws('; ', CASE WHEN facility_id IS NULL THEN NULL WHEN length(facility_id) > 10 THEN 'facility_id too_long' END, CASE WHEN state IS NULL THEN NULL WHEN length(state) > 2 THEN 'state too_long' WHEN NOT regexp_full_match(state, '[A-Za-z]{2}') THEN 'state unparsable' END, CASE WHEN measure_name IS NULL THEN NULL WHEN length(measure_name) > 100 THEN 'measure_name too_long' END, CASE WHEN excess_readmission_ratio IS NULL THEN NULL WHEN NOT regexp_full_match(excess_readmission_ratio, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'excess_readmission_ratio unparsable' WHEN TRY_CAST(excess_readmission_ratio AS DECIMAL(6,4)) IS NULL THEN 'excess_readmission_ratio out_of_range' END, CASE WHEN predicted_readmission_rate IS NULL THEN NULL WHEN NOT regexp_full_match(predicted_readmission_rate, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'predicted_readmission_rate unparsable' WHEN TRY_CAST(predicted_readmission_rate AS DECIMAL(6,4)) IS NULL THEN 'predicted_readmission_rate out_of_range' END, CASE WHEN expected_readmission_rate IS NULL THEN NULL WHEN NOT regexp_full_match(expected_readmission_rate, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'expected_readmission_rate unparsable' WHEN TRY_CAST(expected_readmission_rate AS DECIMAL(6,4)) IS NULL THEN 'expected_readmission_rate out_of_range' END, CASE WHEN number_of_discharges IS NULL THEN NULL WHEN NOT regexp_full_match(number_of_discharges, '[+-]?[0-9]+') THEN 'number_of_discharges unparsable' WHEN NOT coalesce(TRY_CAST(number_of_discharges AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647, false) THEN 'number_of_discharges out_of_range' END, CASE WHEN number_of_readmissions IS NULL THEN NULL WHEN NOT regexp_full_match(number_of_readmissions, '[+-]?[0-9]+') THEN 'number_of_readmissions unparsable' WHEN NOT coalesce(TRY_CAST(number_of_readmissions AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647, false) THEN 'number_of_readmissions out_of_range' END, CASE WHEN start_date IS NULL THEN NULL WHEN NOT (regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(start_date, '%m/%d/%Y') IS NOT NULL) THEN 'start_date unparsable' END, CASE WHEN end_date IS NULL THEN NULL WHEN NOT (regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(end_date, '%m/%d/%Y') IS NOT NULL) THEN 'end_date unparsable' END), '') IS NOT NULL THEN concat_ws('; ', CASE WHEN facility_id IS NULL THEN NULL WHEN length(facility_id) > 10 THEN 'facility_id too_long' END, CASE WHEN state IS NULL THEN NULL WHEN length(state) > 2 THEN 'state too_long' WHEN NOT regexp_full_match(state, '[A-Za-z]{2}') THEN 'state unparsable' END, CASE WHEN measure_name IS NULL THEN NULL WHEN length(measure_name) > 100 THEN 'measure_name too_long' END, CASE WHEN excess_readmission_ratio IS NULL THEN NULL WHEN NOT regexp_full_match(excess_readmission_ratio, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'excess_readmission_ratio unparsable' WHEN TRY_CAST(excess_readmission_ratio AS DECIMAL(6,4)) IS NULL THEN 'excess_readmission_ratio out_of_range' END, CASE WHEN predicted_readmission_rate IS NULL THEN NULL WHEN NOT regexp_full_match(predicted_readmission_rate, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'predicted_readmission_rate unparsable' WHEN TRY_CAST(predicted_readmission_rate AS DECIMAL(6,4)) IS NULL THEN 'predicted_readmission_rate out_of_range' END, CASE WHEN expected_readmission_rate IS NULL THEN NULL WHEN NOT regexp_full_match(expected_readmission_rate, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'expected_readmission_rate unparsable' WHEN TRY_CAST(expected_readmission_rate AS DECIMAL(6,4)) IS NULL THEN 'expected_readmission_rate out_of_range' END, CASE WHEN number_of_discharges IS NULL THEN NULL WHEN NOT regexp_full_match(number_of_discharges, '[+-]?[0-9]+') THEN 'number_of_discharges unparsable' WHEN NOT coalesce(TRY_CAST(number_of_discharges AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647, false) THEN 'number_of_discharges out_of_range' END, CASE WHEN number_of_readmissions IS NULL THEN NULL WHEN NOT regexp_full_match(number_of_readmissions, '[+-]?[0-9]+') THEN 'number_of_readmissions unparsable' WHEN NOT coalesce(TRY_CAST(number_of_readmissions AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647, false) THEN 'number_of_readmissions out_of_range' END, CASE WHEN start_date IS NULL THEN NULL WHEN NOT (regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(start_date, '%m/%d/%Y') IS NOT NULL) THEN 'start_date unparsable' END, CASE WHEN end_date IS NULL THEN NULL WHEN NOT (regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(end_date, '%m/%d/%Y') IS NOT NULL) THEN 'end_date unparsable' END)
                WHEN facility_id IS NULL OR facility_id NOT IN (SELECT facility_id FROM dim_hospital)
                    THEN 'facility not in dim_hospital'
                WHEN rows_per_key > 1 THEN 'conflicting rows for key' END
    FROM rr_chosen
)
SELECT table_name, reason, count(*) AS rows, count(DISTINCT facility_id) AS facilities
FROM q WHERE reason IS NOT NULL
GROUP BY table_name, reason
