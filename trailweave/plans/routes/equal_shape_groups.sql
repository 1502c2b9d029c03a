WITH drawings AS (
    SELECT {'osm_id': osm_id, 'source': source} AS drawing, geometry
    FROM (
        SELECT osm_id, geometry, 'highways' AS source FROM highways
        UNION ALL SELECT osm_id, geometry, 'roads' FROM roads
        UNION ALL SELECT osm_id, geometry, 'routes' FROM $route_mode_overlay
    )
),
shapes AS (
    SELECT grid, drawing, list([a, b] ORDER BY a, b) AS shape FROM $straight_stretches GROUP BY ALL
)
SELECT grid, drawing.source, drawing.osm_id, len(shape) AS stretch_count,
    (min(drawing) OVER equal).osm_id AS first_osm_id, (min(drawing) OVER equal).source AS first_source,
    count(*) OVER equal AS drawing_count, count(DISTINCT drawing.osm_id) OVER equal AS way_count
FROM shapes WINDOW equal AS (PARTITION BY grid, shape)
