-- Per snapshot: facility ids in each raw table, in both and in one only.
WITH i AS (SELECT DISTINCT snapshot_stamp, trim(facility_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS id FROM hospital_info),
r AS (SELECT DISTINCT snapshot_stamp, trim(facility_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS id FROM readmission_records),
a AS (SELECT coalesce(i.snapshot_stamp, r.snapshot_stamp) AS snapshot_stamp, i.id IS NOT NULL AS in_i, r.id IS NOT NULL AS in_r
      FROM i FULL OUTER JOIN r ON i.snapshot_stamp = r.snapshot_stamp AND i.id = r.id)
SELECT snapshot_stamp, count(*) FILTER (WHERE in_i) AS info_facilities, count(*) FILTER (WHERE in_r) AS readmission_facilities,
       count(*) FILTER (WHERE in_i AND in_r) AS both_facilities, count(*) FILTER (WHERE in_i AND NOT in_r) AS info_only,
       count(*) FILTER (WHERE in_r AND NOT in_i) AS readmission_only
FROM a GROUP BY snapshot_stamp
