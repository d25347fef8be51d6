SELECT field_name,
       regexp_replace(regexp_replace(regexp_replace(text, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g')
           AS shape,
       count(*) AS roster_rows, count(DISTINCT text) AS distinct_values,
       count(*) / (SELECT count(*) FROM drivers) AS share, min(row_id) AS first_row_id
FROM drivers UNPIVOT INCLUDE NULLS (text FOR field_name IN (nric, birth, vl_expiry_date))
GROUP BY field_name, shape
