WITH files AS ({{operators/newest_documents.sql}}),
sizes AS (SELECT file_path, count(DISTINCT id) AS n FROM graph_nodes GROUP BY file_path),
folders AS (
    SELECT file_path, '' AS folder FROM files
    UNION
    SELECT file_path, file_path[:place - 1]
    FROM (SELECT file_path, unnest(range(2, length(file_path) + 1)) AS place FROM files)
    WHERE file_path[place] = '/'
)
SELECT folder, if(folder = '', 0, len(split(folder, '/')))::INTEGER AS depth, count(*) AS files,
    sum(coalesce(size_bytes, 0))::BIGINT AS total_bytes,
    sum(coalesce(num_lines, 0))::BIGINT AS total_lines,
    sum(coalesce(n, 0))::BIGINT AS nodes, max(processed_at) AS latest_time
FROM folders JOIN files USING (file_path) LEFT JOIN sizes USING (file_path)
GROUP BY folder
