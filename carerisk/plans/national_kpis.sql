-- One-row national summary.
WITH tiers AS (
    SELECT r.facility_id, count(*) FILTER (WHERE r.excess_readmission_ratio > 1) AS over
    FROM fact_readmission_detail r JOIN dim_hospital h ON h.facility_id = r.facility_id
    GROUP BY r.facility_id
), t AS (
    SELECT count(*) AS tiered,
           count(*) FILTER (WHERE over >= 4) AS high,
           count(*) FILTER (WHERE over >= 2 AND over < 4) AS medium,
           count(*) FILTER (WHERE over < 2) AS low
    FROM tiers
)
SELECT (SELECT count(*) FROM dim_hospital) AS facilities, tiered, high, medium, low,
       CASE WHEN tiered <> 0 THEN CAST(100 * high AS DOUBLE) / CAST(tiered AS DOUBLE) END AS pct_high,
       (SELECT count(excess_readmission_ratio) FROM fact_readmission_detail) AS rated_rows,
       (SELECT count(*) FILTER (WHERE excess_readmission_ratio > 1) FROM fact_readmission_detail) AS over_expected_rows
FROM t
