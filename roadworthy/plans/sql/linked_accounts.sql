WITH RECURSIVE links AS (
    SELECT a.driver_id, b.driver_id AS other FROM drivers a JOIN drivers b USING (phone) WHERE phone <> ''
    UNION
    SELECT a.driver_id, b.driver_id FROM drivers a JOIN drivers b USING (nric)
    WHERE nric <> 'S0000000A' AND a.row_id IN (SELECT row_id FROM validate_roster WHERE nric_valid)
), reach AS (
    SELECT driver_id, driver_id AS other FROM drivers WHERE driver_id IS NOT NULL
    UNION
    SELECT reach.driver_id, links.other FROM reach JOIN links ON links.driver_id = reach.other
)
SELECT driver_id, min(other) AS group_id, count(other) AS group_size FROM reach GROUP BY driver_id
