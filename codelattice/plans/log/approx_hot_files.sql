SELECT topic, origin_file, count(*) AS approx_rows,
    sum(count(*)) OVER (PARTITION BY topic)::BIGINT AS topic_rows
FROM topic_log
WHERE origin_file IS NOT NULL
GROUP BY topic, origin_file
QUALIFY 100 * approx_rows > topic_rows
