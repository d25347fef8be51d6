SELECT response_id, r.nric, r.birth, fetched_at, CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS fetch_date,
       outcome, CAST(count(licence_no) AS INTEGER) AS licences,
       CAST(count(*) FILTER (licence_status = 'Valid') AS INTEGER) AS valid_licences,
       epoch_us(stored_at) - epoch_us(fetched_at) > 3600000000 AS late
FROM response_outcomes r LEFT JOIN json_licence_extract USING (response_id)
WHERE outcome NOT IN ('error', 'bad_list')
GROUP BY ALL
