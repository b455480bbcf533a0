-- The typed condition-level readmission fact.
SELECT * FROM fact_readmission_detail
