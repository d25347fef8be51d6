SELECT * EXCLUDE (row_id), 'insert' AS change_kind
FROM drivers
WHERE driver_id IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY driver_id)
UNION BY NAME
SELECT * FROM roster_changes
