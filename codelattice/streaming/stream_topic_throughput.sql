WITH deliveries AS ({{operators/decoded_deliveries.sql}})
SELECT topic, to_timestamp(epoch_us(logged_at) // 3600000000 * 3600) AS hour_start,
    count(*) AS deliveries, sum(coalesce(strlen(msg_value), 0))::BIGINT AS payload_bytes,
    count(*) FILTER (problem IS NULL) AS events,
    count(*) FILTER (logged_at > event_time + INTERVAL 10 SECOND) AS late_events
FROM deliveries
GROUP BY topic, hour_start
