-- Per measure group: rows, facilities reporting, facilities compared, worse total, share reporting.
SELECT measure_group,
       count(*) AS facilities_with_row,
       count(*) FILTER (WHERE facility_measure_count > 0) AS facilities_reporting,
       count(count_worse) AS facilities_compared,
       CAST(sum(count_worse) AS BIGINT) AS total_worse,
       CASE WHEN (SELECT count(*) FROM dim_hospital) <> 0 THEN
            CAST(100 * count(*) FILTER (WHERE facility_measure_count > 0) AS DOUBLE)
            / CAST((SELECT count(*) FROM dim_hospital) AS DOUBLE) END AS pct_reporting
FROM fact_measure_summary
GROUP BY measure_group
