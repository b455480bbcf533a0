-- The typed measure-group summary.
SELECT * FROM fact_measure_summary
