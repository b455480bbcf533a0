-- The payment fact: each facility and fiscal year from its own latest release.
WITH text AS (
    SELECT release_stamp,
           CASE WHEN upper(trim(COLUMNS(* EXCLUDE (release_stamp, received_at)), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))
                     IN ('', 'NOT AVAILABLE', 'N/A') THEN NULL
                ELSE trim(COLUMNS(* EXCLUDE (release_stamp, received_at)), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END
    FROM payment_adjustments
),
cleaned AS (
    SELECT DISTINCT * REPLACE (CASE WHEN regexp_full_match(facility_id, '[0-9]{1,9}') THEN lpad(facility_id, 10, '0') ELSE facility_id END AS facility_id)
    FROM text
),
current AS (
    SELECT * FROM cleaned c
    WHERE release_stamp = (SELECT max(release_stamp) FROM cleaned o WHERE o.facility_id = c.facility_id AND o.fiscal_year = c.fiscal_year)
),
single AS (SELECT facility_id, fiscal_year FROM current GROUP BY ALL HAVING count(*) = 1)
SELECT facility_id, CAST(fiscal_year AS SMALLINT) AS fiscal_year,
       TRY_CAST(payment_adjustment_factor AS DECIMAL(6,4)) AS payment_adjustment_factor,
       TRY_CAST(base_operating_payments AS DECIMAL(14,2)) AS base_operating_payments, release_stamp
FROM current SEMI JOIN single USING (facility_id, fiscal_year) SEMI JOIN dim_hospital USING (facility_id)
WHERE regexp_full_match(fiscal_year, '[0-9]{4}')
  AND (payment_adjustment_factor IS NULL OR (regexp_full_match(payment_adjustment_factor, '[0-9]+([.][0-9]{1,4})?')
       AND coalesce(TRY_CAST(payment_adjustment_factor AS DECIMAL(6,4)) <= 1, false)))
  AND (base_operating_payments IS NULL OR (regexp_full_match(base_operating_payments, '[0-9]+([.][0-9]{1,2})?')
       AND TRY_CAST(base_operating_payments AS DECIMAL(14,2)) IS NOT NULL))
