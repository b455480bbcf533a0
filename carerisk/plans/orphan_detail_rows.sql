-- Readmission facilities missing from the dimension.
SELECT r.facility_id, max(r.snapshot_stamp) AS snapshot_stamp, count(*) AS rows,
       coalesce(r.facility_id IN (SELECT trim(facility_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) FROM hospital_info), false)
           AS in_hospital_info
FROM rr_chosen r
WHERE r.facility_id IS NULL OR r.facility_id NOT IN (SELECT facility_id FROM dim_hospital)
GROUP BY r.facility_id
