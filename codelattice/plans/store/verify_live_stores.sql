WITH topics AS (
    SELECT unnest(['cpg-nodes', 'cpg-edges', 'cpg-metadata', 'cpg-errors']) AS topic
), messages AS (
    SELECT DISTINCT topic, partition_id, msg_offset,
        CASE WHEN json_valid(msg_value) THEN (msg_value ->> '$.schema_version') IS NOT NULL
            AND (msg_value ->> '$.event_time') IS NOT NULL ELSE false END AS is_complete
    FROM topic_log
), nodes AS ({{streaming/stream_node_sink.sql}}
), edges AS ({{streaming/stream_edge_sink.sql}}
), documents AS ({{streaming/stream_metadata_sink.sql}}
), checks AS (
    SELECT 'topic_listed' AS check_name, topic AS subject, 1 AS examined,
        if(topic IN (SELECT topic FROM broker_topics), 0, 1) AS offenders
    FROM topics
    UNION ALL
    SELECT 'mandatory_fields', topic, count(msg_offset), count(*) FILTER (WHERE NOT is_complete)
    FROM topics LEFT JOIN messages USING (topic)
    GROUP BY topic
    UNION ALL
    SELECT 'unique_keys', 'nodes', count(*), count(*) - count(DISTINCT id) FROM nodes
    UNION ALL
    SELECT 'unique_keys', 'edges', count(*), count(*) - count(DISTINCT id) FROM edges
    UNION ALL
    SELECT 'unique_keys', 'metadata', count(*), count(*) - count(DISTINCT file_path) FROM documents
    UNION ALL
    SELECT 'endpoints', 'edges', count(*), count(*) FILTER (
        WHERE source_id NOT IN (SELECT id FROM nodes) OR target_id NOT IN (SELECT id FROM nodes))
    FROM edges
)
SELECT *, offenders = 0 AS passed FROM checks
