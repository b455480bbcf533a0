-- The typed facility dimension (the load time is not part of this statement).
SELECT * FROM dim_hospital
