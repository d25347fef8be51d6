SELECT to_timestamp((floor(epoch(fetched_at) / 900) - back) * 900) AS window_start, count(*) AS lookups,
       count(*) FILTER (outcome = 'error') AS errors, count(*) FILTER (outcome = 'no_record') AS no_records,
       errors / lookups AS error_share, avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM response_outcomes)
GROUP BY window_start
