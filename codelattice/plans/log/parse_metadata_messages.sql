WITH deliveries AS ({{operators/decoded_deliveries.sql}})
SELECT DISTINCT partition_id, msg_offset, problem,
    id, file_path, size_bytes, sha256, num_lines, processed_at, status, schema_version, event_time
FROM deliveries
WHERE topic = 'cpg-metadata'
