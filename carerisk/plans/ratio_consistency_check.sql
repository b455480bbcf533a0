-- Rows whose ratio differs from predicted / expected by more than 0.001 (tested exactly).
SELECT facility_id, measure_name, start_date, excess_readmission_ratio, predicted_readmission_rate,
       expected_readmission_rate,
       CAST(predicted_readmission_rate AS DOUBLE) / CAST(expected_readmission_rate AS DOUBLE) AS implied_ratio
FROM fact_readmission_detail
WHERE excess_readmission_ratio IS NOT NULL AND predicted_readmission_rate IS NOT NULL
  AND expected_readmission_rate IS NOT NULL AND expected_readmission_rate > 0
  AND abs(predicted_readmission_rate - excess_readmission_ratio * expected_readmission_rate)
      > 0.001 * expected_readmission_rate
