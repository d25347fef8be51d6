SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_position,
       CAST(row_position // (count(*) OVER () // 40 + 1) AS INTEGER) AS shard
FROM drivers
