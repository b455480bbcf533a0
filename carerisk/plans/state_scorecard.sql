-- Per dimension state: facilities, worse summaries, tiers and mean rating.
WITH counts AS (
    SELECT facility_id, count(*) FILTER (WHERE excess_readmission_ratio > 1) AS over
    FROM fact_readmission_detail GROUP BY facility_id
), worse AS (
    SELECT facility_id, count_worse FROM fact_measure_summary WHERE measure_group = 'readmission'
)
SELECT h.state, count(*) AS facilities,
       count(*) FILTER (WHERE w.count_worse > 0) AS worse_readmission_facilities,
       count(c.facility_id) AS tiered,
       count(*) FILTER (WHERE c.over >= 4) AS high_risk,
       CASE WHEN count(c.facility_id) <> 0 THEN
            CAST(100 * count(*) FILTER (WHERE c.over >= 4) AS DOUBLE) / CAST(count(c.facility_id) AS DOUBLE) END
            AS pct_high_risk,
       avg(h.hospital_overall_rating) AS avg_rating
FROM dim_hospital h
LEFT JOIN worse w ON w.facility_id = h.facility_id
LEFT JOIN counts c ON c.facility_id = h.facility_id
WHERE h.state IS NOT NULL
GROUP BY h.state
