WITH nodes AS (SELECT DISTINCT * FROM graph_nodes), edges AS (SELECT DISTINCT * FROM graph_edges),
fans AS (
    SELECT s.type AS source_type, e.type AS edge_type, t.type AS target_type, s.id, count(*) AS n
    FROM edges e JOIN nodes s ON s.id = e.source_id JOIN nodes t ON t.id = e.target_id
    GROUP BY ALL
)
SELECT source_type, edge_type, target_type, sum(n)::BIGINT AS edges, count(*) AS sources,
    max(n) AS max_fan_out
FROM fans
GROUP BY ALL
