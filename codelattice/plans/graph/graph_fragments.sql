WITH RECURSIVE edges AS ({{plans/graph/attached_edges.sql}}),
links AS (SELECT source_id, target_id FROM edges UNION SELECT target_id, source_id FROM edges),
smallest (id, piece_id) USING KEY (id) AS (
    SELECT DISTINCT id, id FROM graph_nodes
    UNION ALL
    SELECT target_id, min(s.piece_id)
    FROM smallest s JOIN links ON source_id = s.id
    JOIN recurring.smallest known ON known.id = target_id AND s.piece_id < known.piece_id
    GROUP BY target_id
)
SELECT piece_id, count(DISTINCT n.id) AS nodes, count(DISTINCT e.id) AS edges,
    count(DISTINCT file_path) AS files, min(file_path) AS first_file,
    coalesce(bool_or(n.type = 'Module'), false) AS has_root
FROM smallest JOIN graph_nodes n USING (id) LEFT JOIN edges e ON e.source_id = n.id
GROUP BY piece_id
