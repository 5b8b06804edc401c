SELECT file_path, count(*) OVER file AS documents,
    count(DISTINCT sha256) OVER file AS distinct_hashes, documents = 1 AS single_document,
    doc_id, sha256 AS latest_sha256, processed_at AS latest_time
FROM source_metadata
WHERE file_path IS NOT NULL
WINDOW file AS (PARTITION BY file_path)
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY processed_at DESC, doc_id DESC) = 1
