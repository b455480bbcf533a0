-- Rated rows per condition in ratio buckets of width 0.05.
SELECT measure_name,
       CAST(CAST(floor(CAST(excess_readmission_ratio * 10000 AS BIGINT) / 500) * 500 AS DECIMAL(20,0)) / 10000
            AS DECIMAL(6,4)) AS bucket_low,
       count(*) AS rows
FROM fact_readmission_detail
WHERE excess_readmission_ratio IS NOT NULL
GROUP BY ALL
