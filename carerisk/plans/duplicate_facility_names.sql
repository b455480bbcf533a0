-- Facility names shared by two or more facilities, compared in lower case.
SELECT lower(facility_name) AS name_key,
       count(DISTINCT facility_id) AS facilities,
       count(DISTINCT facility_name) AS spellings,
       count(DISTINCT state) AS states
FROM dim_hospital
WHERE facility_name IS NOT NULL
GROUP BY lower(facility_name)
HAVING count(DISTINCT facility_id) >= 2
