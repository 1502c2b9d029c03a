WITH old AS $facilities_on_highways,
new AS $facility_layer_stream,
features_to_tile AS (
    SELECT unnest([11, 12, 13, 14]) AS zoom, 16 AS buffer_pixels, osm_id, geometry
    FROM ((FROM old EXCEPT FROM new) UNION ALL (FROM new EXCEPT FROM old))
)
SELECT zoom, tile_x, tile_y, count(DISTINCT osm_id) AS changed_ways
FROM $tiles_meeting_features GROUP BY ALL
