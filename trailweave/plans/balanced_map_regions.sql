WITH features AS (
    SELECT * EXCLUDE (releases), unnest(releases) AS release_no, len(releases) = 1 AS is_changed,
        $bounding_box AS bbox
    FROM (SELECT * EXCLUDE (release_no), list(release_no) AS releases FROM $map_states GROUP BY ALL)
),
placed AS (
    SELECT *, 2 * $half_world / 2 ** region_zoom AS width,
        floor(((bbox.xmin + bbox.xmax) / 2 + $half_world) / width) AS east,
        floor(($half_world - (bbox.ymin + bbox.ymax) / 2) / width) AS south
    FROM features, (SELECT range::INT AS region_zoom FROM range(23))
),
cells AS (
    SELECT release_no, layer, zoom, region_zoom,
        least(east, 2 ** region_zoom - 1)::INT AS tile_x,
        least(south, 2 ** region_zoom - 1)::INT AS tile_y,
        bool_or(is_changed) AS is_changed, count(*) AS features, sum(len(geometry)) AS vertices,
        min(bbox.xmin) AS xmin, min(bbox.ymin) AS ymin, max(bbox.xmax) AS xmax, max(bbox.ymax) AS ymax
    FROM placed GROUP BY ALL
),
regions AS (
    FROM cells
    WINDOW family AS (PARTITION BY release_no, layer, zoom, region_zoom, tile_x // 2, tile_y // 2)
    QUALIFY (region_zoom = 0 OR sum(features) OVER family > 1 AND sum(vertices) OVER family > 1000)
        AND (region_zoom = 22 OR features = 1 OR vertices <= 1000)
)
SELECT layer, zoom, region_zoom, tile_x, tile_y,
    CASE WHEN after.features IS NULL THEN 'dropped' WHEN before.features IS NULL THEN 'created'
        WHEN before.is_changed OR after.is_changed THEN 'rewritten' ELSE 'kept' END AS status,
    coalesce(after.features, 0) AS feature_count, coalesce(after.vertices, 0)::BIGINT AS vertex_count,
    after.xmin, after.ymin, after.xmax, after.ymax
FROM (FROM regions WHERE release_no = 0) AS before
FULL JOIN (FROM regions WHERE release_no = 1) AS after USING (layer, zoom, region_zoom, tile_x, tile_y)
