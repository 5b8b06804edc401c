-- Each file's newest document in the metadata export.
FROM source_metadata
WHERE file_path IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY processed_at DESC, doc_id DESC) = 1
