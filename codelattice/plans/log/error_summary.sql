WITH log_events AS ({{operators/log_events.sql}}),
per_file AS (
    SELECT make_timestamp(epoch_us(occurred_at))::DATE AS error_day, error_type, file_path,
        count(*) AS n
    FROM (
        SELECT DISTINCT file_path, occurred_at, error_type
        FROM log_events WHERE topic = 'cpg-errors'
    )
    GROUP BY ALL
)
SELECT error_day, error_type, sum(n)::BIGINT AS failures, count(*) AS files,
    first(file_path ORDER BY n DESC, file_path) AS top_file, max(n) AS top_file_failures
FROM per_file
GROUP BY error_day, error_type
