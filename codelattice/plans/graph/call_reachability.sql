WITH functions AS ({{plans/graph/stored_functions.sql}}),
calls AS ({{plans/graph/resolve_calls.sql}}),
arcs AS (SELECT caller_id AS source_id, function_id AS target_id FROM calls WHERE candidates > 0),
origins AS (SELECT id FROM functions WHERE name IN ('main', 'run')),
reached AS ({{operators/shortest_paths.sql}})
SELECT id, file_path, name, origin IS NOT NULL AS reachable, hops, origin AS entry_id
FROM functions LEFT JOIN reached USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY hops, origin) = 1
