-- Tiered facilities with a compared readmission summary, by worse flag and tier.
WITH tiers AS (
    SELECT r.facility_id,
           CASE WHEN count(*) FILTER (WHERE r.excess_readmission_ratio > 1) >= 4 THEN 'High'
                WHEN count(*) FILTER (WHERE r.excess_readmission_ratio > 1) >= 2 THEN 'Medium'
                ELSE 'Low' END AS risk_tier
    FROM fact_readmission_detail r JOIN dim_hospital h ON h.facility_id = r.facility_id
    GROUP BY r.facility_id
)
SELECT f.count_worse > 0 AS has_worse, t.risk_tier, count(*) AS facilities
FROM tiers t
JOIN fact_measure_summary f ON f.facility_id = t.facility_id
WHERE f.measure_group = 'readmission' AND f.count_worse IS NOT NULL
GROUP BY f.count_worse > 0, t.risk_tier
