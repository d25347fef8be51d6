-- DuckDB takes the first of repeated members and tolerates NaN and trailing commas, so this states the outcome
-- only of bodies without those.
WITH documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM registry_responses
)
SELECT *, CASE
    WHEN json_type(document) IS DISTINCT FROM 'OBJECT' OR json_type(document, '$.status') <> 'OBJECT' THEN 'error'
    WHEN json_extract(document, '$.status.statusCode')::VARCHAR IN ('0', '0.0', 'false') THEN 'no_record'
    WHEN coalesce(json_extract(document, '$.vlInfos')::VARCHAR, 'null')
         IN ('null', 'false', '0', '0.0', '[]', '{}', '""') THEN 'no_licences'
    WHEN list_distinct(json_type(document, '$.vlInfos[*]')) = ['OBJECT'] THEN 'ok'
    ELSE 'bad_list' END AS outcome
FROM documents
