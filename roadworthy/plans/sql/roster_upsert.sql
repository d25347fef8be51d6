SELECT driver_id, driver_name, nric, birth, type, car_type, vl_expiry_date, phone, joined_on,
       change_id AS last_change_id
FROM account_events
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND change_kind <> 'delete'
