-- Per facility id: first and last snapshot, and snapshots per raw table.
WITH i AS (SELECT trim(facility_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS id, snapshot_stamp FROM hospital_info),
r AS (SELECT trim(facility_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS id, snapshot_stamp FROM readmission_records),
ids AS (SELECT id FROM i UNION SELECT id FROM r)
SELECT ids.id AS facility_id,
       (SELECT min(s) FROM (SELECT snapshot_stamp AS s FROM i WHERE i.id = ids.id UNION ALL SELECT snapshot_stamp FROM r WHERE r.id = ids.id)) AS first_snapshot,
       (SELECT max(s) FROM (SELECT snapshot_stamp AS s FROM i WHERE i.id = ids.id UNION ALL SELECT snapshot_stamp FROM r WHERE r.id = ids.id)) AS last_snapshot,
       (SELECT count(DISTINCT snapshot_stamp) FROM i WHERE i.id = ids.id) AS info_snapshots,
       (SELECT count(DISTINCT snapshot_stamp) FROM r WHERE r.id = ids.id) AS readmission_snapshots
FROM ids
