-- The successes and failures that have a time.
SELECT file_path, topic = 'cpg-metadata' AS ok, if(ok, processed_at, occurred_at) AS moment,
    error_type, msg_offset, partition_id
FROM ({{operators/log_events.sql}})
WHERE topic IN ('cpg-metadata', 'cpg-errors') AND moment IS NOT NULL
