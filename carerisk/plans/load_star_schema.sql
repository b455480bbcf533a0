-- Rows written and rows quarantined per star table of one load.
SELECT 'dim_hospital' AS table_name, (SELECT count(*) FROM dim_hospital) AS rows_written,
       (SELECT coalesce(sum(raw_rows), 0) FROM hi_chosen) - (SELECT coalesce(sum(raw_rows), 0) FROM hi_accepted) AS rows_quarantined
UNION ALL
SELECT 'fact_measure_summary', (SELECT count(*) FROM fact_measure_summary),
       (SELECT count(*) FROM ms_text
        WHERE NOT (facility_measure_count IS NULL AND count_better IS NULL AND count_no_different IS NULL
                   AND count_worse IS NULL AND group_footnote IS NULL))
       - (SELECT count(*) FROM ms_accepted)
UNION ALL
SELECT 'fact_readmission_detail', (SELECT count(*) FROM fact_readmission_detail),
       (SELECT coalesce(sum(raw_rows), 0) FROM rr_chosen) - (SELECT coalesce(sum(raw_rows), 0) FROM rr_accepted)
