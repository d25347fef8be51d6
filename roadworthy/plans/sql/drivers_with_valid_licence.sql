SELECT row_id, driver_id, driver_name, nric, type, car_type
FROM drivers
WHERE row_id IN (SELECT row_id FROM eligible_licences WHERE licence_status = 'Valid')
