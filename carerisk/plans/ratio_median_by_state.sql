-- Exact lower median excess ratio per fact state.
SELECT state, count(*) AS rated_rows, count(DISTINCT facility_id) AS facilities,
       quantile_disc(excess_readmission_ratio, 0.5) AS median_ratio
FROM fact_readmission_detail
WHERE excess_readmission_ratio IS NOT NULL
GROUP BY state
