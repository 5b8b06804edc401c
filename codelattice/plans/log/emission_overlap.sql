WITH emitted AS ({{plans/log/emitted_events.sql}}),
sets AS (
    SELECT origin_file, event_time, coalesce(list(DISTINCT id) FILTER (is_node), []) AS nodes,
        coalesce(list(DISTINCT id) FILTER (is_edge), []) AS edges
    FROM emitted GROUP BY origin_file, event_time
), pairs AS (
    SELECT *, lag(event_time) OVER w AS previous_time, lag(nodes) OVER w AS old_nodes,
        lag(edges) OVER w AS old_edges
    FROM sets WINDOW w AS (PARTITION BY origin_file ORDER BY event_time)
)
SELECT origin_file, event_time, previous_time,
    len(list_intersect(nodes, old_nodes)) AS kept_nodes,
    len(nodes) - kept_nodes AS added_nodes, len(old_nodes) - kept_nodes AS removed_nodes,
    len(list_intersect(edges, old_edges)) AS kept_edges,
    len(edges) - kept_edges AS added_edges, len(old_edges) - kept_edges AS removed_edges,
    greatest(added_nodes, removed_nodes, added_edges, removed_edges) = 0 AS stable
FROM pairs
WHERE previous_time IS NOT NULL
