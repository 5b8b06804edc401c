WITH log_events AS ({{operators/log_events.sql}}),
known AS (
    SELECT id, min(logged_at) AS since FROM (
        SELECT id, logged_at FROM log_events WHERE topic = 'cpg-nodes'
        UNION ALL SELECT id, TIMESTAMPTZ '-infinity' FROM graph_nodes
    ) GROUP BY id
), attempts AS (
    SELECT e.*, CASE WHEN s.since >= t.since THEN s.since WHEN s.since < t.since THEN t.since END
        AS ready_at
    FROM log_events e
    LEFT JOIN known s ON s.id = e.source_id
    LEFT JOIN known t ON t.id = e.target_id
    WHERE topic = 'cpg-edges' AND e.id NOT IN (SELECT id FROM graph_edges)
)
SELECT id, type, origin_file, count(*) OVER (PARTITION BY id) AS attempts, logged_at, ready_at
FROM attempts
QUALIFY bool_and(ready_at IS NULL OR ready_at > logged_at) OVER (PARTITION BY id)
    AND row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC, partition_id DESC) = 1
