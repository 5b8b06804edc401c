WITH functions AS ({{plans/graph/stored_functions.sql}}),
matches AS (
    SELECT e.id AS edge_id, caller.id AS caller_id, callee, f.id, f.event_time,
        CASE WHEN f.id IS NULL THEN 'unresolved'
             WHEN f.file_path = caller.file_path THEN 'file' ELSE 'package' END AS scope
    FROM (SELECT DISTINCT * FROM graph_edges WHERE type = 'CALL') e
    JOIN functions caller ON caller.id = e.source_id
    LEFT JOIN functions f ON f.name = callee AND f.package = caller.package
        AND f.file_path IS NOT NULL AND caller.file_path IS NOT NULL
    QUALIFY scope = min(scope) OVER (PARTITION BY edge_id)
)
SELECT edge_id, caller_id, callee, scope, count(id) AS candidates,
    first(id ORDER BY event_time DESC NULLS LAST, id) AS function_id
FROM matches
GROUP BY edge_id, caller_id, callee, scope
