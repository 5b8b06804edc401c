WITH files AS (
    SELECT file_path, count(DISTINCT id) AS nodes, count(doc_id) AS documents,
        max(event_time) AS graph_time, max(processed_at) AS metadata_time
    FROM (
        SELECT file_path, id, event_time FROM graph_nodes
        UNION ALL BY NAME SELECT file_path, doc_id, processed_at FROM source_metadata
    )
    WHERE file_path IS NOT NULL
    GROUP BY file_path
)
SELECT file_path,
    CASE WHEN documents = 0 THEN 'graph_only'
         WHEN nodes = 0 THEN 'metadata_only'
         WHEN graph_time IS NULL OR metadata_time IS NULL THEN 'unknown'
         WHEN graph_time = metadata_time THEN 'in_sync'
         WHEN graph_time < metadata_time THEN 'graph_behind'
         ELSE 'metadata_behind' END AS state,
    nodes, documents, graph_time, metadata_time
FROM files
