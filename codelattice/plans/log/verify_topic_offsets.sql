WITH listed AS (
    SELECT topic, unnest(range(num_partitions))::INTEGER AS partition_id, true AS declared
    FROM broker_topics
), held AS (
    SELECT topic, partition_id, min(msg_offset) AS low, max(msg_offset) + 1 AS high,
        count(DISTINCT msg_offset) AS present
    FROM topic_log GROUP BY ALL
)
SELECT topic, partition_id, coalesce(low, 0) AS begin_offset, coalesce(high, 0) AS end_offset,
    coalesce(high - low, 0) AS messages, coalesce(present, 0) AS present,
    coalesce(declared, false) AS declared,
    topic IN ('cpg-nodes', 'cpg-edges', 'cpg-metadata', 'cpg-errors') AS required
FROM listed FULL JOIN held USING (topic, partition_id)
