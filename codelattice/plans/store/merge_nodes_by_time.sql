WITH log_events AS ({{operators/log_events.sql}}),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS events FROM log_events WHERE topic = 'cpg-nodes'
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY event_time DESC, msg_offset DESC, partition_id DESC) = 1
)
SELECT w.id,
    CASE WHEN s.id IS NULL THEN 'inserted'
         WHEN w.event_time > coalesce(s.event_time, '-infinity') THEN 'updated'
         ELSE 'skipped' END AS action,
    events,
    if(action = 'skipped', s.type, w.type) AS type,
    if(action = 'skipped', s.file_path, w.file_path) AS file_path,
    if(action = 'skipped', s.code, w.code) AS code,
    if(action = 'skipped', s.event_time, w.event_time) AS event_time
FROM winners w LEFT JOIN (SELECT DISTINCT * FROM graph_nodes) s ON s.id = w.id
