WITH edges AS ({{plans/graph/attached_edges.sql}}), arcs AS (FROM edges WHERE type = 'AST'),
origins AS ({{plans/graph/stored_functions.sql}}),
reached AS ({{operators/shortest_paths.sql}})
SELECT id, origin AS function_id, name AS function_name, hops AS distance
FROM reached JOIN (SELECT id AS origin, name FROM origins) USING (origin)
WHERE origin <> id
QUALIFY row_number() OVER (PARTITION BY id ORDER BY hops, origin) = 1
