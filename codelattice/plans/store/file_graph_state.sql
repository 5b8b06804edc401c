WITH nodes AS (SELECT DISTINCT * FROM graph_nodes), edges AS (SELECT DISTINCT * FROM graph_edges)
SELECT file_path, count(DISTINCT n.id) AS nodes, count(e.id) AS out_edges,
    count(*) FILTER (e.type = 'AST') AS ast_edges, count(*) FILTER (e.type = 'CFG') AS cfg_edges,
    count(*) FILTER (e.type = 'DFG') AS dfg_edges, count(*) FILTER (e.type = 'CALL') AS call_edges,
    max(n.event_time) AS latest_time
FROM nodes n LEFT JOIN edges e ON e.source_id = n.id
WHERE file_path IS NOT NULL
GROUP BY file_path
