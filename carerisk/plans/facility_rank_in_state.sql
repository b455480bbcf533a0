-- Rank of each high-volume facility within its state by rounded mean ratio (ties share a rank).
WITH per_facility AS (
    SELECT facility_id, sum(CAST(excess_readmission_ratio * 10000 AS HUGEINT)) AS s, count(*) AS n,
           sum(number_of_discharges) AS total_discharges
    FROM fact_readmission_detail WHERE excess_readmission_ratio IS NOT NULL GROUP BY facility_id
), q AS (
    SELECT p.facility_id, h.state,
           CAST((2000 * p.s + 10000 * p.n) // (20000 * p.n) AS DOUBLE) / 1000 AS avg_excess_readmission_ratio
    FROM per_facility p JOIN dim_hospital h ON h.facility_id = p.facility_id
    WHERE p.total_discharges > 100
)
SELECT facility_id, state, avg_excess_readmission_ratio,
       CAST(rank() OVER (PARTITION BY state ORDER BY avg_excess_readmission_ratio DESC) AS INTEGER) AS rank_in_state,
       count(*) OVER (PARTITION BY state) AS state_facilities
FROM q
