WITH log_events AS ({{operators/log_events.sql}}),
pauses AS (
    SELECT *, occurred_at > lag(occurred_at) OVER (PARTITION BY file_path ORDER BY occurred_at)
        + INTERVAL 10 MINUTE AS after_pause
    FROM (SELECT DISTINCT file_path, occurred_at FROM log_events WHERE topic = 'cpg-errors')
    WHERE occurred_at IS NOT NULL
)
SELECT file_path, min(occurred_at) AS burst_start, max(occurred_at) AS burst_end,
    count(*) AS failures
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY file_path ORDER BY occurred_at) AS n
    FROM pauses
)
GROUP BY file_path, n
