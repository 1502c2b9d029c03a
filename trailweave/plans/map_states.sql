-- The features of both layers as built (release 0) and after both feeds (release 1).
SELECT 0 AS release_no, 'route' AS layer, * FROM $route_pyramid_build
UNION ALL BY NAME
SELECT 1 AS release_no, 'route' AS layer, * FROM $route_pyramid_refresh
UNION ALL BY NAME
SELECT 0 AS release_no, 'facility' AS layer, 11 AS zoom, * FROM $facility_layer_build
UNION ALL BY NAME
SELECT 1 AS release_no, 'facility' AS layer, 11 AS zoom, * FROM $facility_layer_refresh
