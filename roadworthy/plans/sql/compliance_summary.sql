SELECT CASE grouping(type, car_type) WHEN 3 THEN 'all' WHEN 1 THEN 'type' ELSE 'type_car' END AS grain,
       type, car_type, coalesce(remarks, 'Passed') AS verdict,
       count(*) AS roster_rows, count(DISTINCT driver_id) AS accounts,
       roster_rows / sum(roster_rows) OVER (PARTITION BY grain, type, car_type) AS share
FROM compliance_check
GROUP BY remarks, ROLLUP (type, car_type)
