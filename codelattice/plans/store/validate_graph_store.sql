WITH nodes AS (SELECT id, type, file_path, count(*) AS copies FROM graph_nodes GROUP BY ALL),
edges AS (
    SELECT e.id, e.type, if(s.id IS NULL, t.file_path, s.file_path) AS file_path,
        s.id IS NOT NULL AS has_source, t.id IS NOT NULL AS has_target, count(*) AS copies
    FROM graph_edges e
    LEFT JOIN nodes s ON s.id = e.source_id
    LEFT JOIN nodes t ON t.id = e.target_id
    GROUP BY ALL
)
SELECT 'duplicate_node' AS problem, id, type, file_path, copies FROM nodes WHERE copies > 1
UNION ALL SELECT 'duplicate_edge', id, type, file_path, copies FROM edges WHERE copies > 1
UNION ALL
SELECT if(has_source, 'missing_target', if(has_target, 'missing_source', 'missing_both')),
    id, type, file_path, copies
FROM edges WHERE NOT (has_source AND has_target)
