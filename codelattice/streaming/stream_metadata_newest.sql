WITH log_events AS ({{operators/log_events.sql}})
SELECT file_path, sha256, size_bytes, num_lines, processed_at, partition_id, msg_offset,
    row_number() OVER (file ORDER BY msg_offset DESC, partition_id DESC) > 1 AS overtaken
FROM log_events
WHERE topic = 'cpg-metadata'
WINDOW file AS (PARTITION BY file_path)
QUALIFY row_number() OVER (file ORDER BY processed_at DESC, msg_offset DESC, partition_id DESC) = 1
