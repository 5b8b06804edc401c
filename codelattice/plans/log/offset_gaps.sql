SELECT topic, partition_id, lag(msg_offset) OVER w + 1 AS gap_start, msg_offset - 1 AS gap_end,
    msg_offset - lag(msg_offset) OVER w - 1 AS missing,
    lag(logged_at) OVER w AS logged_before, logged_at AS logged_after
FROM topic_log
WINDOW w AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing > 0
