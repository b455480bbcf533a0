-- Facilities whose readmission rows carry a different state than the dimension.
SELECT r.facility_id, h.state AS dim_state, r.state AS detail_state, count(*) AS rows
FROM fact_readmission_detail r
JOIN dim_hospital h ON h.facility_id = r.facility_id
WHERE r.state IS NOT NULL AND h.state IS NOT NULL AND r.state <> h.state
GROUP BY r.facility_id, h.state, r.state
