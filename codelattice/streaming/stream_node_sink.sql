WITH log_events AS ({{operators/log_events.sql}})
SELECT id, type, label, file_path, start_line, start_column, end_line, end_column, code, name,
    schema_version, event_time
FROM (FROM graph_nodes UNION ALL BY NAME FROM log_events WHERE topic = 'cpg-nodes')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC, partition_id DESC) = 1
