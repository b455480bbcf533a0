-- The 15 fact states with the highest share of facilities with a rated row above 1.
WITH per_state AS (
    SELECT state,
           count(DISTINCT facility_id) AS hospitals_reporting,
           count(DISTINCT facility_id) FILTER (WHERE excess_readmission_ratio > 1) AS hospitals_at_risk
    FROM fact_readmission_detail
    WHERE excess_readmission_ratio IS NOT NULL
    GROUP BY state
)
SELECT state, hospitals_reporting, hospitals_at_risk,
       CAST((2000 * CAST(hospitals_at_risk AS HUGEINT) + hospitals_reporting) // (2 * hospitals_reporting) AS DOUBLE) / 10
           AS pct_hospitals_at_risk
FROM per_state
ORDER BY pct_hospitals_at_risk DESC, state ASC NULLS LAST
LIMIT 15
