WITH emitted AS ({{plans/log/emitted_events.sql}}),
confirmed AS (
    SELECT DISTINCT file_path AS origin_file, event_time, true AS found
    FROM ({{operators/log_events.sql}}) WHERE topic = 'cpg-metadata'
)
SELECT origin_file, event_time, count(DISTINCT id) FILTER (is_node) AS nodes,
    count(DISTINCT id) FILTER (is_edge AND type = 'AST') AS ast_edges,
    count(found) > 0 AS has_metadata, has_metadata AND ast_edges = nodes - 1 AS complete
FROM emitted LEFT JOIN confirmed USING (origin_file, event_time)
GROUP BY origin_file, event_time
