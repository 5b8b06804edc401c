-- The offsets and commit files of all checkpoints, and whether their batch is committed.
SELECT split_part(path, '/', 1) AS consumer, split_part(path, '/', 2) AS kind,
    try_cast(split_part(path, '/', 3) AS BIGINT) AS batch_id, content,
    bool_or(kind = 'commits') OVER (PARTITION BY consumer, batch_id) AS committed
FROM checkpoint_files
WHERE regexp_full_match(path, '[^/]*/(offsets|commits)/(0|[1-9][0-9]{0,17})')
