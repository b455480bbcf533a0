-- Changes of star rating between consecutive accepted snapshots of a facility.
WITH d AS (SELECT DISTINCT * FROM hi_clean),
c AS (SELECT d.*, count(*) OVER (PARTITION BY facility_id, snapshot_stamp) AS key_rows FROM d),
a AS (
    SELECT facility_id, snapshot_stamp, facility_name, upper(state) AS state, hospital_type, hospital_ownership,
           CASE upper(emergency_services) WHEN 'YES' THEN true WHEN 'NO' THEN false END AS emergency_services,
           CAST(CAST(hospital_overall_rating AS DECIMAL(38,0)) AS SMALLINT) AS hospital_overall_rating
    FROM c
    WHERE facility_id IS NOT NULL AND length(facility_id) <= 10 AND key_rows = 1 AND facility_name IS NOT NULL
      AND (citytown IS NULL OR length(citytown) <= 100)
      AND (countyparish IS NULL OR length(countyparish) <= 100)
      AND (state IS NULL OR (length(state) <= 2 AND regexp_full_match(state, '[A-Za-z]{2}')))
      AND (zip_code IS NULL OR length(zip_code) <= 10)
      AND (telephone_number IS NULL OR length(telephone_number) <= 20)
      AND (hospital_type IS NULL OR length(hospital_type) <= 100)
      AND (hospital_ownership IS NULL OR length(hospital_ownership) <= 100)
      AND (meets_criteria_for_birthing_friendly_designation IS NULL
           OR length(meets_criteria_for_birthing_friendly_designation) <= 10)
      AND (emergency_services IS NULL OR upper(emergency_services) IN ('YES', 'NO'))
      AND (hospital_overall_rating IS NULL
           OR (regexp_full_match(hospital_overall_rating, '[+-]?[0-9]+')
               AND TRY_CAST(hospital_overall_rating AS DECIMAL(38,0)) BETWEEN 1 AND 5))
),
p AS (
    SELECT facility_id, lag(snapshot_stamp) OVER w AS from_snapshot, snapshot_stamp AS to_snapshot,
           lag(hospital_overall_rating) OVER w AS old_rating, hospital_overall_rating AS new_rating
    FROM a WINDOW w AS (PARTITION BY facility_id ORDER BY snapshot_stamp)
)
SELECT facility_id, from_snapshot, to_snapshot, old_rating, new_rating,
       CASE WHEN new_rating > old_rating THEN 'up' WHEN new_rating < old_rating THEN 'down' ELSE 'unknown' END AS direction
FROM p
WHERE from_snapshot IS NOT NULL AND old_rating IS DISTINCT FROM new_rating
