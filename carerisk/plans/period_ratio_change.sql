-- Ratio change between consecutive reporting periods of a facility's condition.
WITH p AS (
    SELECT facility_id, measure_name,
           lag(start_date) OVER w AS earlier_start, start_date AS later_start,
           lag(excess_readmission_ratio) OVER w AS earlier_ratio, excess_readmission_ratio AS later_ratio
    FROM fact_readmission_detail
    WHERE excess_readmission_ratio IS NOT NULL
    WINDOW w AS (PARTITION BY facility_id, measure_name ORDER BY start_date)
)
SELECT facility_id, measure_name, earlier_start, later_start, earlier_ratio, later_ratio,
       CAST(later_ratio - earlier_ratio AS DECIMAL(7,4)) AS change,
       CASE WHEN later_ratio > earlier_ratio THEN 'worse' WHEN later_ratio < earlier_ratio THEN 'better'
            ELSE 'same' END AS direction
FROM p
WHERE earlier_start IS NOT NULL
