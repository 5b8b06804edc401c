WITH firsts AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN json(msg_value) END AS payload
    FROM topic_log
    QUALIFY row_number() OVER (PARTITION BY topic ORDER BY partition_id, msg_offset) = 1
)
SELECT topic, partition_id, msg_offset, msg_key, msg_value,
    (payload ->> 'schema_version') IS NOT NULL AS has_schema_version,
    (payload ->> 'event_time') IS NOT NULL AS has_event_time
FROM (VALUES ('cpg-nodes'), ('cpg-edges'), ('cpg-metadata')) AS sampled (topic)
LEFT JOIN firsts USING (topic)
