WITH nodes AS (SELECT DISTINCT * FROM graph_nodes), edges AS (SELECT DISTINCT * FROM graph_edges)
SELECT callee, count(*) AS call_sites, count(DISTINCT source_id) AS callers,
    count(DISTINCT file_path) AS files, count(DISTINCT split(file_path, '/')[1]) AS packages,
    rank() OVER (ORDER BY count(*) DESC) AS usage_rank
FROM edges e LEFT JOIN nodes n ON n.id = e.source_id
WHERE e.type = 'CALL' AND callee <> ''
GROUP BY callee
