WITH log_events AS ({{operators/log_events.sql}}),
exported AS ({{operators/newest_documents.sql}})
SELECT file_path, id, size_bytes, sha256, num_lines, processed_at, status, schema_version,
    event_time
FROM (FROM exported UNION ALL BY NAME FROM log_events WHERE topic = 'cpg-metadata')
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY msg_offset DESC, partition_id DESC) = 1
