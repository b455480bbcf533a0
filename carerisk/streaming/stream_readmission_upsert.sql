-- The readmission fact the stream maintains: the batch fact.
SELECT * FROM fact_readmission_detail
