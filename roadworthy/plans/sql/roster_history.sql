WITH effective AS (
    SELECT *, CASE WHEN change_kind <> 'delete'
                   THEN json_array(driver_name, nric, birth, type, car_type, vl_expiry_date, phone, joined_on) END
                  AS state
    FROM account_events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY driver_id ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT driver_id, CAST(count(state) OVER timeline AS INTEGER) AS version_no,
       driver_name, nric, birth, type, car_type, vl_expiry_date, phone, joined_on,
       change_id, changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to
FROM effective
WINDOW timeline AS (PARTITION BY driver_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY state IS NOT NULL
