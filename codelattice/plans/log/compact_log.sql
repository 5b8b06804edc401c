WITH log_events AS ({{operators/log_events.sql}})
SELECT topic, subject, partition_id, msg_offset, msg_key, msg_value,
    count(*) OVER (PARTITION BY topic, subject) - 1 AS superseded
FROM (
    SELECT *, if(topic IN ('cpg-nodes', 'cpg-edges'), id, file_path) AS subject FROM log_events
)
QUALIFY row_number() OVER (
    PARTITION BY topic, subject ORDER BY msg_offset DESC, partition_id DESC) = 1
