WITH log_events AS ({{operators/log_events.sql}}),
hashed AS (
    SELECT *, sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(CASE topic
        WHEN 'cpg-nodes' THEN file_path || ':' || ast_path
        WHEN 'cpg-edges' THEN origin_file || ':' || source_id || '->' || target_id || ':' || type
        WHEN 'cpg-metadata' THEN file_path
        ELSE file_path || ':error' END)) AS h
    FROM log_events
), judged AS (
    SELECT *, id <> h[1:8] || '-' || h[9:12] || '-5' || h[14:16] || '-'
        || printf('%x', 8 + ('0x' || h[17])::INTEGER % 4) || h[18:20] || '-' || h[21:32] AS differs
    FROM hashed
)
SELECT topic, schema_version, count(*) AS events, count(differs) AS checked,
    count(*) FILTER (differs) AS wrong, count(DISTINCT origin_file) FILTER (differs) AS wrong_files
FROM judged
GROUP BY topic, schema_version
