SELECT 'route' AS layer, zoom, NULL::BIGINT AS osm_id, * EXCLUDE (zoom, line_id)
FROM $route_pyramid_refresh
UNION ALL BY NAME
SELECT 'facility' AS layer, unnest([11, 12, 13]) AS zoom, * FROM $facility_layer_refresh
