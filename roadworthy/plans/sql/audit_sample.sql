SELECT row_id, driver_id, coalesce(remarks, 'Passed') AS verdict, sha256('audit-2026-06:' || row_id) AS ticket,
       count(*) OVER stratum / ceil(count(*) OVER stratum / 20) AS weight
FROM compliance_check
WINDOW stratum AS (PARTITION BY remarks)
QUALIFY row_number() OVER (stratum ORDER BY ticket, row_id) <= ceil(count(*) OVER stratum / 20)
