WITH features_to_tile AS (
    SELECT unnest([11, 12, 13, 14]) AS zoom, 16 AS buffer_pixels, * FROM $facility_layer_build
)
SELECT zoom, tile_x, tile_y, geometry, COLUMNS('highway|facility|access')
FROM $tiles_meeting_features
