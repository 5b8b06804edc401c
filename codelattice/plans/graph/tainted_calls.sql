WITH edges AS ({{plans/graph/attached_edges.sql}}),
arcs AS (
    SELECT source_id, target_id FROM edges WHERE type = 'DFG'
    UNION
    SELECT target_id, source_id FROM edges e JOIN graph_nodes parent ON parent.id = source_id
    WHERE e.type = 'AST' AND parent.type IN (
        'Call', 'keyword', 'Attribute', 'Subscript', 'BinOp', 'JoinedStr', 'FormattedValue',
        'Tuple', 'List', 'Dict', 'Assign', 'AnnAssign')
), origins AS (
    SELECT target_id AS id FROM edges WHERE type = 'CALL' AND callee IN ('input', 'getenv')
), reached AS ({{operators/shortest_paths.sql}})
SELECT DISTINCT origin AS origin_id, id AS sink_id, hops, file_path, start_line AS sink_line,
    code AS sink_code
FROM reached JOIN graph_nodes USING (id)
WHERE origin <> id AND id IN (
    SELECT target_id FROM edges WHERE type = 'CALL' AND callee IN ('eval', 'exec', 'system'))
