SELECT a.id, a.file_path, a.start_line, a.code,
    coalesce(string_agg(DISTINCT n.name, ',' ORDER BY n.name), '') AS names
FROM graph_nodes a
JOIN graph_edges down ON down.source_id = a.id AND down.type = 'AST'
JOIN graph_nodes n ON n.id = down.target_id AND n.type = 'Name'
JOIN graph_edges further ON further.source_id = n.id AND further.type = 'AST'
JOIN graph_nodes context ON context.id = further.target_id AND context.type = 'Store'
WHERE a.type IN ('Assign', 'AnnAssign')
    AND a.id NOT IN (SELECT source_id FROM graph_edges WHERE type = 'DFG')
GROUP BY a.id, a.file_path, a.start_line, a.code
