-- Each row of features_to_tile(zoom, geometry, buffer_pixels, ...) once per tile that it meets.
WITH boxed AS (
    SELECT *, $bounding_box AS box, 256 * $pixel_size AS size, buffer_pixels * $pixel_size AS buffer
    FROM features_to_tile
),
near_columns AS (
    SELECT *, unnest(range(((box.xmin + $half_world) / size)::INT - 2,
        ((box.xmax + $half_world) / size)::INT + 2))::INT AS tile_x
    FROM boxed
),
near_tiles AS (
    SELECT *, unnest(range((($half_world - box.ymax) / size)::INT - 2,
        (($half_world - box.ymin) / size)::INT + 2))::INT AS tile_y
    FROM near_columns
)
SELECT * EXCLUDE (box, size, buffer, buffer_pixels) FROM near_tiles
WHERE least(tile_x, tile_y) >= 0 AND greatest(tile_x, tile_y) < 2 ** zoom
    AND box.xmin <= (tile_x + 1) * size - $half_world + buffer
    AND box.xmax >= tile_x * size - $half_world - buffer
    AND box.ymin <= $half_world - tile_y * size + buffer
    AND box.ymax >= $half_world - (tile_y + 1) * size - buffer
