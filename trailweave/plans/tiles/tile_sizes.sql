SELECT layer, zoom, tile_x, tile_y, count(*) AS feature_count,
    sum(len(geometry))::BIGINT AS vertex_count
FROM (
    SELECT 'route' AS layer, zoom, tile_x, tile_y, geometry FROM $route_tile_contents
    UNION ALL
    SELECT 'facility', zoom, tile_x, tile_y, geometry FROM $facility_tiles
)
GROUP BY ALL
