WITH emitted AS ({{plans/log/emitted_events.sql}}),
node_lists AS (
    SELECT origin_file, event_time, coalesce(list(id) FILTER (is_node), []) AS node_ids
    FROM emitted GROUP BY origin_file, event_time
)
SELECT origin_file, event_time, count(*) FILTER (is_node) AS nodes,
    count(*) FILTER (is_edge) AS edges,
    nodes - count(DISTINCT id) FILTER (is_node) AS duplicate_nodes,
    edges - count(DISTINCT id) FILTER (is_edge) AS duplicate_edges,
    count(*) FILTER (is_edge AND NOT list_has_all(node_ids, [source_id, target_id]))
        AS dangling_edges,
    duplicate_nodes = 0 AND duplicate_edges = 0 AND dangling_edges = 0 AS valid
FROM emitted JOIN node_lists USING (origin_file, event_time)
GROUP BY origin_file, event_time
