WITH outcomes AS ({{plans/log/file_outcomes.sql}}),
recoveries AS (
    SELECT *, min(moment) FILTER (ok) OVER (PARTITION BY file_path ORDER BY moment DESC)
        AS recovered_at
    FROM outcomes
)
SELECT file_path, min(moment) AS first_failure, max(moment) AS last_failure,
    count(DISTINCT moment) AS failures, recovered_at,
    (epoch_us(recovered_at) - epoch_us(min(moment))) // 1000000 AS outage_seconds
FROM recoveries
WHERE NOT ok
GROUP BY file_path, recovered_at
