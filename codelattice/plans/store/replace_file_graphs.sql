WITH log_events AS ({{operators/log_events.sql}}),
node_events AS (
    SELECT origin_file AS file_path, event_time, id FROM log_events WHERE topic = 'cpg-nodes'
), finished AS (
    SELECT file_path, max(event_time) AS event_time
    FROM node_events
    SEMI JOIN (FROM log_events WHERE topic = 'cpg-metadata') USING (file_path, event_time)
    GROUP BY file_path
), replacing AS (
    FROM finished f WHERE NOT EXISTS (
        FROM graph_nodes n WHERE n.file_path = f.file_path AND n.event_time >= f.event_time)
), sent AS (
    SELECT DISTINCT file_path, id, true AS is_sent
    FROM node_events JOIN replacing USING (file_path, event_time)
), held AS (SELECT DISTINCT file_path, id, true AS is_held FROM graph_nodes)
SELECT file_path, id, if(is_sent AND is_held, 'kept', if(is_sent, 'added', 'deleted')) AS change,
    event_time AS replaced_at
FROM sent FULL JOIN held USING (file_path, id) JOIN replacing USING (file_path)
