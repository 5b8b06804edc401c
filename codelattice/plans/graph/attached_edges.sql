-- Each stored edge once, if both its ends are stored.
SELECT DISTINCT * FROM graph_edges
WHERE source_id IN (SELECT id FROM graph_nodes) AND target_id IN (SELECT id FROM graph_nodes)
