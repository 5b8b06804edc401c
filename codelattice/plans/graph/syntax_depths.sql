WITH edges AS ({{plans/graph/attached_edges.sql}}), arcs AS (FROM edges WHERE type = 'AST'),
origins AS (SELECT id FROM graph_nodes WHERE type = 'Module'),
reached AS ({{operators/shortest_paths.sql}})
SELECT id, file_path, hops AS depth, origin AS root_id
FROM graph_nodes LEFT JOIN reached USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY hops, origin) = 1
