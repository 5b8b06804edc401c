WITH outcomes AS ({{plans/log/file_outcomes.sql}}),
marked AS (
    SELECT *, max(moment) FILTER (ok) OVER (PARTITION BY file_path) AS last_success FROM outcomes
)
SELECT file_path, if(ok, 'SUCCESS', 'FAILED') AS status, last_success,
    max(moment) FILTER (NOT ok) OVER file AS last_failure, if(ok, NULL, error_type) AS error_type,
    count(DISTINCT moment) FILTER (last_success IS NULL OR moment > last_success) OVER file
        AS open_failures
FROM marked
WINDOW file AS (PARTITION BY file_path)
QUALIFY row_number() OVER (
    file ORDER BY moment DESC, ok DESC, msg_offset DESC, partition_id DESC) = 1
