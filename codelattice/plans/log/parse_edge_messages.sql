WITH deliveries AS ({{operators/decoded_deliveries.sql}})
SELECT DISTINCT partition_id, msg_offset, problem,
    id, source_id, target_id, type, callee, schema_version, event_time
FROM deliveries
WHERE topic = 'cpg-edges'
