WITH nodes AS (
    SELECT DISTINCT id, file_path, max(event_time) OVER (PARTITION BY file_path) AS latest_time,
        coalesce(event_time < latest_time, false) AS stale
    FROM graph_nodes WHERE file_path IS NOT NULL
)
SELECT s.file_path, s.latest_time, count(DISTINCT s.id) FILTER (NOT s.stale) AS kept_nodes,
    count(DISTINCT s.id) FILTER (s.stale) AS stale_nodes,
    count(e.id) FILTER ((s.stale OR t.stale OR e.event_time < s.latest_time) IS NOT TRUE)
        AS kept_edges,
    count(e.id) - kept_edges AS stale_edges
FROM nodes s
LEFT JOIN (SELECT DISTINCT * FROM graph_edges) e ON e.source_id = s.id
LEFT JOIN nodes t ON t.id = e.target_id
GROUP BY s.file_path, s.latest_time
