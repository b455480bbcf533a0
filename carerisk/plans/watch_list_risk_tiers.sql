-- Every watch-list facility with its condition-level risk tier.
WITH counts AS (
    SELECT facility_id, count(*) FILTER (WHERE excess_readmission_ratio > 1) AS conditions_over_expected
    FROM fact_readmission_detail GROUP BY facility_id
)
SELECT h.facility_id, h.facility_name, f.count_worse AS worse_readmission_measures, h.hospital_overall_rating,
       CASE WHEN c.facility_id IS NULL THEN NULL
            WHEN c.conditions_over_expected >= 4 THEN 'High'
            WHEN c.conditions_over_expected >= 2 THEN 'Medium' ELSE 'Low' END AS risk_tier,
       c.conditions_over_expected
FROM dim_hospital h
JOIN fact_measure_summary f ON h.facility_id = f.facility_id
LEFT JOIN counts c ON c.facility_id = h.facility_id
WHERE f.measure_group = 'readmission' AND f.count_worse >= 1 AND h.emergency_services = false
