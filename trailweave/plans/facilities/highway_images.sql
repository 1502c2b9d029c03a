-- The old and new images of the highway feed, each once.
WITH sides AS (
    SELECT seq, batch_id, op, osm_id, true AS is_old, before.* FROM highway_changes
    WHERE op IN ('UPDATE', 'DELETE') AND before IS NOT NULL
    UNION ALL
    SELECT seq, batch_id, op, osm_id, false, after.* FROM highway_changes
    WHERE op IN ('INSERT', 'UPDATE') AND after IS NOT NULL
)
SELECT DISTINCT seq, batch_id, op, is_old, osm_id, geometry,
    coalesce(COLUMNS('highway|bicycle|oneway|cycleway|junction'), '')
FROM sides
