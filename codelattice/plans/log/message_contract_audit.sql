WITH deliveries AS ({{operators/decoded_deliveries.sql}}),
messages AS (SELECT DISTINCT *, problem IS NULL AS usable FROM deliveries)
SELECT topic, count(msg_offset) AS messages, count(*) FILTER (usable) AS events,
    count(problem) AS rejected,
    count(*) FILTER (usable AND schema_version IS NULL) AS missing_version,
    count(*) FILTER (usable AND schema_version <> '1.0.0') AS other_version,
    count(*) FILTER (usable AND event_time IS NULL) AS missing_time,
    count(*) FILTER (usable AND (msg_key IS NULL OR id IS NULL OR msg_key <> id)) AS key_mismatch
FROM (VALUES ('cpg-nodes'), ('cpg-edges'), ('cpg-metadata'), ('cpg-errors')) AS required (topic)
LEFT JOIN messages USING (topic)
GROUP BY topic
