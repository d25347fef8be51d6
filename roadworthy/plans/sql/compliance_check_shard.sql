SELECT row_id, 'Jun' AS month_label, shard, driver_id, expiry, remarks
FROM compliance_check JOIN assign_shards USING (row_id)
WHERE shard = 7
