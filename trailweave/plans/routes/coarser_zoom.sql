-- The next zoom down from the rows of finer_zoom.
WITH lines_to_simplify AS (
    SELECT finer_zoom.* REPLACE (zoom - 1 AS zoom), $pixel_size / 2 AS tolerance
    FROM finer_zoom
    -- For each zoom, the length and level that a line needs to enter it.
    JOIN (VALUES (12, 20, 4), (11, 75, 4), (10, 125, 4), (9, 250, 4), (8, 500, 4), (7, 1000, 3),
        (6, 2000, 3), (5, 2000, 2), (4, 2000, 1)) AS limits(entered, min_length, max_level)
        ON entered = zoom - 1
    WHERE $planar_length > min_length AND least(bicycle_network, hiking_network) <= max_level
)
FROM $douglas_peucker
