-- The facility dimension the stream maintains: the batch dimension without its load time.
SELECT * FROM dim_hospital
