-- The fewest hops from each of origins (id) to all that it reaches over arcs (source_id, target_id).
WITH RECURSIVE paths (origin, id, hops) USING KEY (origin, id) AS (
    SELECT DISTINCT id, id, 0 FROM origins
    UNION ALL
    SELECT DISTINCT p.origin, a.target_id, p.hops + 1
    FROM paths p JOIN arcs a ON a.source_id = p.id
    ANTI JOIN recurring.paths seen ON seen.origin = p.origin AND seen.id = a.target_id
)
FROM paths
