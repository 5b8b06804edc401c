-- The node and edge events that belong to an emission.
SELECT *, topic = 'cpg-nodes' AS is_node, topic = 'cpg-edges' AS is_edge
FROM ({{operators/log_events.sql}})
WHERE topic IN ('cpg-nodes', 'cpg-edges') AND origin_file IS NOT NULL AND event_time IS NOT NULL
