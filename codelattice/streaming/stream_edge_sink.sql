WITH log_events AS ({{operators/log_events.sql}}),
known AS (SELECT id FROM graph_nodes UNION SELECT id FROM log_events WHERE topic = 'cpg-nodes'),
applying AS (
    FROM log_events
    WHERE topic = 'cpg-edges' AND source_id IN (FROM known) AND target_id IN (FROM known)
)
SELECT id, source_id, target_id, type, callee, schema_version, event_time
FROM (FROM graph_edges UNION ALL BY NAME FROM applying)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC, partition_id DESC) = 1
