WITH deliveries AS ({{operators/decoded_deliveries.sql}})
SELECT DISTINCT partition_id, msg_offset, problem,
    id, type, label, file_path, ast_path, start_line, start_column, end_line, end_column,
    code, name, const_value, schema_version, event_time
FROM deliveries
WHERE topic = 'cpg-nodes'
