WITH log_events AS ({{operators/log_events.sql}}),
parses AS (
    FROM log_events
    WHERE topic = 'cpg-metadata' AND processed_at IS NOT NULL AND sha256 IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY file_path, processed_at ORDER BY msg_offset DESC, partition_id DESC) = 1
), changes AS (
    SELECT *, sha256 IS DISTINCT FROM
        lag(sha256) OVER (PARTITION BY file_path ORDER BY processed_at) AS changed
    FROM parses
), versions AS (
    SELECT file_path, version_no, sha256, min(processed_at) AS valid_from, count(*) AS runs,
        first(size_bytes ORDER BY processed_at) AS size_bytes,
        first(num_lines ORDER BY processed_at) AS num_lines
    FROM (
        SELECT *, count(*) FILTER (changed)
            OVER (PARTITION BY file_path ORDER BY processed_at)::INTEGER AS version_no
        FROM changes
    )
    GROUP BY file_path, version_no, sha256
)
SELECT file_path, version_no, sha256, valid_from, lead(valid_from) OVER w AS valid_to, runs,
    size_bytes, num_lines, num_lines::BIGINT - lag(num_lines) OVER w AS line_change
FROM versions
WINDOW w AS (PARTITION BY file_path ORDER BY version_no)
