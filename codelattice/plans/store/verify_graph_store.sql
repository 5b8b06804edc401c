SELECT 'total' AS section, 'nodes' AS item, count(*) AS n FROM graph_nodes
UNION ALL SELECT 'total', 'edges', count(*) FROM graph_edges
UNION ALL (
    SELECT 'node_type', type, count(*) AS n FROM graph_nodes
    GROUP BY type ORDER BY n DESC, type NULLS LAST LIMIT 10
)
UNION ALL SELECT 'edge_type', type, count(*) FROM graph_edges GROUP BY type
UNION ALL SELECT 'file', file_path, count(*) FROM graph_nodes GROUP BY file_path
UNION ALL SELECT 'duplicates', 'node_ids', count(*)
FROM (SELECT id FROM graph_nodes GROUP BY id HAVING count(*) > 1)
