SELECT row_id, response_id, fetched_at, body,
       (SELECT count(DISTINCT r.response_id) FROM registry_responses r WHERE r.nric = d.nric AND r.birth = d.birth)
           AS responses
FROM drivers d LEFT JOIN latest_responses USING (nric, birth)
