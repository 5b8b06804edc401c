WITH functions AS ({{plans/graph/stored_functions.sql}}),
calls AS ({{plans/graph/resolve_calls.sql}})
SELECT *, fan_in = 0 AS uncalled
FROM (
    SELECT id, file_path, name,
        (SELECT count(*) FROM calls WHERE caller_id = id) AS call_sites,
        (SELECT count(*) FROM calls WHERE caller_id = id AND function_id IS NULL) AS unresolved,
        (SELECT count(DISTINCT function_id) FROM calls WHERE caller_id = id AND function_id <> id)
            AS fan_out,
        (SELECT count(DISTINCT caller_id) FROM calls WHERE function_id = id AND caller_id <> id)
            AS fan_in
    FROM functions
)
