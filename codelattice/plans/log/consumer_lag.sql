WITH positions AS (
    FROM ({{plans/log/planned_offsets.sql}})
    WHERE committed
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY consumer)
)
SELECT consumer, topic, partition_id, batch_id, end_offset AS next_offset,
    count(DISTINCT msg_offset) FILTER (msg_offset >= end_offset) AS unread,
    min(logged_at) FILTER (msg_offset >= end_offset) AS oldest_unread,
    greatest(coalesce(min(msg_offset) - end_offset, 0), 0) AS expired
FROM positions LEFT JOIN topic_log USING (topic, partition_id)
WHERE partition_id IS NOT NULL
GROUP BY consumer, topic, partition_id, batch_id, end_offset
