-- The maximal chains of ways_to_stitch(osm_id, geometry, fields, directed).
-- Every way walks off both its ends, and gives up on meeting a lower way.
WITH RECURSIVE
paired AS (
    SELECT osm_id, side, fields, directed, geometry[IF(side = 0, 1, -1)] AS point
    FROM ways_to_stitch, (VALUES (0), (1)) AS sides(side)
    QUALIFY count(*) OVER (PARTITION BY fields, point) = 2
),
links AS (
    SELECT a.osm_id, a.side, b.osm_id AS next_id, b.side AS next_side
    FROM paired AS a JOIN paired AS b ON a.point = b.point
    WHERE a.fields IS NOT DISTINCT FROM b.fields AND a.osm_id != b.osm_id
        AND (NOT a.directed OR a.side != b.side)
),
walk(line_id, heading, step, osm_id, side) AS (
    SELECT osm_id, side, 0, osm_id, side FROM ways_to_stitch, (VALUES (0), (1)) AS sides(side)
    UNION ALL
    SELECT line_id, heading, step + 1, next_id, 1 - next_side
    FROM walk JOIN links USING (osm_id, side)
    WHERE step = 0 OR osm_id > line_id
),
lowest AS (
    SELECT line_id, bool_or(step > 0 AND osm_id = line_id) AS is_ring
    FROM walk GROUP BY line_id HAVING min(osm_id) = line_id
),
placed AS (
    SELECT line_id, osm_id, fields, IF(heading = 1, step, -step) AS position,
        IF(side = heading, geometry, list_reverse(geometry)) AS part
    FROM walk JOIN lowest USING (line_id) JOIN ways_to_stitch USING (osm_id)
    WHERE IF(heading = 1, step = 0 OR osm_id != line_id, step > 0 AND NOT is_ring)
),
joined AS (
    SELECT line_id, fields, list(osm_id ORDER BY position) AS way_ids,
        flatten(list(part ORDER BY position)) AS geometry
    FROM placed GROUP BY ALL
)
SELECT line_id, way_ids, $without_repeats AS geometry, fields.* FROM joined
