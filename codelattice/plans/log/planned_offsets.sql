-- The end offsets in every readable offsets file. A file that names none has one row of nulls.
WITH plans AS (
    SELECT *, split_part(content, chr(10), 3) AS line,
        CASE WHEN json_valid(line) THEN json(line) END AS body
    FROM ({{plans/log/batch_files.sql}}) WHERE kind = 'offsets'
)
SELECT consumer, batch_id, committed, topics.key AS topic,
    try_cast(ends.key AS INTEGER) AS partition_id, try_cast(ends.value AS BIGINT) AS end_offset
FROM plans
LEFT JOIN json_each(body) AS topics ON true
LEFT JOIN json_each(topics.value) AS ends ON true
WHERE json_type(body) = 'OBJECT'
QUALIFY bool_and(
    (topics.key IS NULL OR topics.type = 'OBJECT')
    AND (ends.key IS NULL OR partition_id IS NOT NULL AND ends.type IN ('BIGINT', 'UBIGINT'))
) OVER (PARTITION BY consumer, batch_id)
