WITH deliveries AS ({{operators/decoded_deliveries.sql}})
SELECT DISTINCT partition_id, msg_offset, problem,
    id, file_path, error_message, error_type, stack_trace, occurred_at, schema_version, event_time
FROM deliveries
WHERE topic = 'cpg-errors'
