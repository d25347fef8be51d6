SELECT row_id, licence_no, licence_type, licence_status, expiry
FROM valid_rows JOIN latest_responses USING (nric, birth) JOIN json_licence_extract USING (response_id)
WHERE CASE licence_type
    WHEN 'Taxi Driver''s Vocational Licence (TDVL)'
        THEN type = 'TAXI' OR type IN ('PRIVATE_HIRE', 'HOURLY_RENTAL') AND car_type IS DISTINCT FROM 3001
    WHEN 'Private Hire Car Driver''s Vocational Licence (PDVL)'
        THEN type IN ('PRIVATE_HIRE', 'HOURLY_RENTAL') AND car_type IS DISTINCT FROM 3001
    WHEN 'Bus Driver''s Vocational Licence (BDVL)'
        THEN type IN ('PRIVATE_HIRE', 'HOURLY_RENTAL') AND car_type = 3001 END
