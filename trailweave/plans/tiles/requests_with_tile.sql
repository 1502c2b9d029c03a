-- The valid requests, each with the tile that holds the centre of its window.
WITH placed AS (
    SELECT *, floor(((bbox.xmin + bbox.xmax) / 2 + $half_world) / (256 * $pixel_size)) AS east,
        floor(($half_world - (bbox.ymin + bbox.ymax) / 2) / (256 * $pixel_size)) AS south
    FROM $valid_requests
)
SELECT *, greatest(0, least(east, 2 ** zoom - 1))::INT AS tile_x,
    greatest(0, least(south, 2 ** zoom - 1))::INT AS tile_y
FROM placed
