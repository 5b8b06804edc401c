SELECT *, surplus_nodes + surplus_edges + dangling_edges = 0 AS valid
FROM (
    SELECT (SELECT count(*) - count(DISTINCT id) FROM graph_nodes) AS surplus_nodes,
        (SELECT count(*) - count(DISTINCT id) FROM graph_edges) AS surplus_edges,
        (SELECT count(*) FROM graph_edges
         WHERE source_id NOT IN (SELECT id FROM graph_nodes)
            OR target_id NOT IN (SELECT id FROM graph_nodes)) AS dangling_edges
)
