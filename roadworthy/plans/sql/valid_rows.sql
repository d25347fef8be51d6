SELECT * FROM drivers WHERE row_id IN (SELECT row_id FROM validate_roster WHERE remarks IS NULL)
