WITH items AS (
    SELECT response_id, nric, birth, unnest(json_extract(document, '$.vlInfos[*]')) AS item,
           generate_subscripts(json_extract(document, '$.vlInfos[*]'), 1) AS place
    FROM response_outcomes
    WHERE outcome = 'ok'
)
SELECT response_id, CAST(place AS INTEGER) AS licence_no, nric, birth,
       CASE json_type(item, 'type') WHEN 'VARCHAR' THEN json_extract_string(item, 'type') END AS licence_type,
       CASE json_type(item, 'status') WHEN 'VARCHAR' THEN json_extract_string(item, 'status') END AS licence_status,
       CASE json_type(item, 'expiryDate') WHEN 'VARCHAR' THEN json_extract_string(item, 'expiryDate') END AS expiry
FROM items
