WITH files AS ({{plans/log/batch_files.sql}})
SELECT consumer, count(*) FILTER (kind = 'offsets') AS batches,
    max(batch_id) FILTER (kind = 'offsets') AS latest_batch,
    max(batch_id) FILTER (kind = 'commits') AS committed_batch,
    coalesce(latest_batch = max(batch_id) FILTER (NOT committed), false) AS unfinished,
    CASE WHEN unfinished THEN latest_batch WHEN batches = 0 THEN 0 ELSE latest_batch + 1 END
        AS resume_batch
FROM (SELECT DISTINCT split_part(path, '/', 1) AS consumer FROM checkpoint_files)
LEFT JOIN files USING (consumer)
GROUP BY consumer
