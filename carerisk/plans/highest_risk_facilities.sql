-- The 25 facilities with more than 100 rated discharges and the highest mean excess ratio.
WITH per_facility AS (
    SELECT facility_id, count(*) AS conditions_reported,
           sum(CAST(excess_readmission_ratio * 10000 AS HUGEINT)) AS ratio_units, count(*) AS n,
           CAST(sum(number_of_discharges) AS BIGINT) AS total_discharges
    FROM fact_readmission_detail
    WHERE excess_readmission_ratio IS NOT NULL
    GROUP BY facility_id
)
SELECT h.facility_name, h.state, h.hospital_ownership, p.conditions_reported,
       CAST((2000 * p.ratio_units + 10000 * p.n) // (20000 * p.n) AS DOUBLE) / 1000 AS avg_excess_readmission_ratio,
       p.total_discharges
FROM per_facility p
JOIN dim_hospital h ON p.facility_id = h.facility_id
WHERE p.total_discharges > 100
ORDER BY avg_excess_readmission_ratio DESC, h.facility_id
LIMIT 25
