SELECT row_id, birth AS date_of_birth, nric AS identification_number, 1 AS identification_type FROM valid_rows
