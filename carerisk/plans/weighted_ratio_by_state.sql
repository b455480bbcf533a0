-- Discharge-weighted and plain mean excess ratio (4 places) per dimension state.
WITH g AS (
    SELECT h.state, count(DISTINCT r.facility_id) AS facilities,
           CAST(sum(r.number_of_discharges) AS BIGINT) AS total_discharges,
           sum(CAST(r.excess_readmission_ratio * 10000 AS HUGEINT) * r.number_of_discharges) AS w,
           sum(CAST(r.excess_readmission_ratio * 10000 AS HUGEINT)) AS s, count(*) AS n
    FROM fact_readmission_detail r JOIN dim_hospital h ON h.facility_id = r.facility_id
    WHERE r.excess_readmission_ratio IS NOT NULL AND r.number_of_discharges > 0
    GROUP BY h.state
)
SELECT state, facilities, total_discharges,
       CAST((2 * 10000 * w + 10000 * total_discharges) // (2 * 10000 * CAST(total_discharges AS HUGEINT)) AS DOUBLE) / 10000
           AS weighted_ratio,
       CAST((2 * 10000 * s + 10000 * n) // (2 * 10000 * n) AS DOUBLE) / 10000 AS plain_ratio
FROM g
