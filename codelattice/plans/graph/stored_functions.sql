-- Each stored function once.
SELECT DISTINCT id, file_path, name, event_time, split_part(file_path, '/', 1) AS package
FROM graph_nodes
WHERE type IN ('FunctionDef', 'AsyncFunctionDef')
