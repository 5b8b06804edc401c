WITH functions AS ({{plans/graph/stored_functions.sql}}),
calls AS ({{plans/graph/resolve_calls.sql}}),
arcs AS (SELECT caller_id AS source_id, function_id AS target_id FROM calls WHERE candidates > 0),
origins AS (SELECT id FROM functions),
reached AS ({{operators/shortest_paths.sql}}),
circles AS (
    SELECT there.id, min(there.origin) AS group_id, count(*) AS group_size
    FROM reached there JOIN reached back ON back.origin = there.id AND back.id = there.origin
    GROUP BY there.id
)
FROM (
    SELECT id, file_path, name, group_id, group_size,
        id IN (SELECT source_id FROM arcs WHERE source_id = target_id) AS calls_itself
    FROM functions JOIN circles USING (id)
)
WHERE group_size > 1 OR calls_itself
