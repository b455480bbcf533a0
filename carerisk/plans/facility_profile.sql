-- One profile row per facility.
WITH stats AS (
    SELECT facility_id, count(measure_name) AS reported,
           count(*) FILTER (WHERE excess_readmission_ratio > 1) AS over,
           sum(CAST(excess_readmission_ratio * 10000 AS HUGEINT)) AS ratio_units,
           count(excess_readmission_ratio) AS rated,
           CAST(sum(number_of_discharges) AS BIGINT) AS total_discharges
    FROM fact_readmission_detail GROUP BY facility_id
)
SELECT h.facility_id, h.facility_name, h.state, h.hospital_overall_rating,
       f.count_worse AS readmission_count_worse,
       coalesce(s.reported, 0) AS conditions_reported,
       coalesce(s.over, 0) AS conditions_over_expected,
       CASE WHEN s.facility_id IS NULL THEN NULL WHEN s.over >= 4 THEN 'High' WHEN s.over >= 2 THEN 'Medium'
            ELSE 'Low' END AS risk_tier,
       CASE WHEN s.rated > 0 THEN
            CAST(CAST((2 * 10000 * s.ratio_units + 10000 * s.rated) // (2 * 10000 * s.rated) AS DECIMAL(38,0)) / 10000
                 AS DECIMAL(10,4)) END AS mean_ratio,
       s.total_discharges
FROM dim_hospital h
LEFT JOIN fact_measure_summary f ON f.facility_id = h.facility_id AND f.measure_group = 'readmission'
LEFT JOIN stats s ON s.facility_id = h.facility_id
