-- Every row of the log with its problem, if any, and its typed payload fields.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN json(msg_value) END AS payload FROM topic_log
), judged AS (
    SELECT *, CASE
        WHEN msg_value IS NULL THEN 'no_value'
        WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN CASE WHEN topic = 'cpg-nodes' THEN json_type(payload, 'id') = 'VARCHAR'
                  WHEN topic = 'cpg-edges'
                      THEN json_type(payload, 'id') = 'VARCHAR'
                          AND json_type(payload, 'source_id') = 'VARCHAR'
                          AND json_type(payload, 'target_id') = 'VARCHAR'
                  WHEN topic IN ('cpg-metadata', 'cpg-errors')
                      THEN json_type(payload, 'file_path') = 'VARCHAR'
             END IS NOT TRUE THEN 'unidentified'
    END AS problem
    FROM parsed
), usable AS (
    SELECT *, CASE WHEN problem IS NULL THEN payload END AS body,
        body -> 'properties' AS properties,
        '^-?\d+$' AS whole, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z' AS iso
    FROM judged
)
SELECT
    topic, partition_id, msg_offset, msg_key, msg_value, origin_file, logged_at, problem,
    if(json_type(body, 'id') = 'VARCHAR', body ->> 'id', NULL) AS id,
    if(json_type(body, 'type') = 'VARCHAR', body ->> 'type', NULL) AS type,
    if(json_type(body, 'label') = 'VARCHAR', body ->> 'label', NULL) AS label,
    if(json_type(body, 'file_path') = 'VARCHAR', body ->> 'file_path', NULL) AS file_path,
    if(json_type(body, 'ast_path') = 'VARCHAR', body ->> 'ast_path', NULL) AS ast_path,
    if(json_type(body, 'code') = 'VARCHAR', body ->> 'code', NULL) AS code,
    if(json_type(body, 'source_id') = 'VARCHAR', body ->> 'source_id', NULL) AS source_id,
    if(json_type(body, 'target_id') = 'VARCHAR', body ->> 'target_id', NULL) AS target_id,
    if(json_type(body, 'sha256') = 'VARCHAR', body ->> 'sha256', NULL) AS sha256,
    if(json_type(body, 'status') = 'VARCHAR', body ->> 'status', NULL) AS status,
    if(json_type(body, 'error_message') = 'VARCHAR', body ->> 'error_message', NULL)
        AS error_message,
    if(json_type(body, 'error_type') = 'VARCHAR', body ->> 'error_type', NULL) AS error_type,
    if(json_type(body, 'stack_trace') = 'VARCHAR', body ->> 'stack_trace', NULL) AS stack_trace,
    if(json_type(body, 'schema_version') = 'VARCHAR', body ->> 'schema_version', NULL)
        AS schema_version,
    try_cast(regexp_extract(json_extract(body, 'start_line'), whole) AS INTEGER) AS start_line,
    try_cast(regexp_extract(json_extract(body, 'start_column'), whole) AS INTEGER) AS start_column,
    try_cast(regexp_extract(json_extract(body, 'end_line'), whole) AS INTEGER) AS end_line,
    try_cast(regexp_extract(json_extract(body, 'end_column'), whole) AS INTEGER) AS end_column,
    try_cast(regexp_extract(json_extract(body, 'num_lines'), whole) AS INTEGER) AS num_lines,
    try_cast(regexp_extract(json_extract(body, 'size_bytes'), whole) AS BIGINT) AS size_bytes,
    if(json_type(properties, 'name') = 'VARCHAR', properties ->> 'name', NULL) AS name,
    if(json_type(properties, 'value') = 'VARCHAR', properties ->> 'value', NULL) AS const_value,
    if(json_type(properties, 'callee') = 'VARCHAR', properties ->> 'callee', NULL) AS callee,
    CASE WHEN regexp_full_match(body ->> 'event_time', iso)
        THEN try_cast(body ->> 'event_time' AS TIMESTAMPTZ) END AS event_time,
    CASE WHEN regexp_full_match(body ->> 'processed_at', iso)
        THEN try_cast(body ->> 'processed_at' AS TIMESTAMPTZ) END AS processed_at,
    CASE WHEN regexp_full_match(body ->> 'occurred_at', iso)
        THEN try_cast(body ->> 'occurred_at' AS TIMESTAMPTZ) END AS occurred_at
FROM usable
