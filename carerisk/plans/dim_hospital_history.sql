-- Validity intervals of each facility's tracked attributes over every accepted snapshot.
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
f AS (
    SELECT a.*,
           lag(snapshot_stamp) OVER w IS NULL
           OR facility_name IS DISTINCT FROM lag(facility_name) OVER w
           OR state IS DISTINCT FROM lag(state) OVER w
           OR hospital_type IS DISTINCT FROM lag(hospital_type) OVER w
           OR hospital_ownership IS DISTINCT FROM lag(hospital_ownership) OVER w
           OR emergency_services IS DISTINCT FROM lag(emergency_services) OVER w
           OR hospital_overall_rating IS DISTINCT FROM lag(hospital_overall_rating) OVER w AS starts
    FROM a WINDOW w AS (PARTITION BY facility_id ORDER BY snapshot_stamp)
),
v AS (
    SELECT facility_id, snapshot_stamp AS valid_from,
           lead(snapshot_stamp) OVER (PARTITION BY facility_id ORDER BY snapshot_stamp) AS valid_to,
           facility_name, state, hospital_type, hospital_ownership, emergency_services, hospital_overall_rating
    FROM f WHERE starts
)
SELECT facility_id, valid_from, valid_to, valid_to IS NULL AS is_current, facility_name, state, hospital_type,
       hospital_ownership, emergency_services, hospital_overall_rating
FROM v
