-- Cuts each segment wherever it crosses a grid line, and files each piece by its middle.
WITH in_tile_units AS (
    SELECT coalesce(facility, facility_right, facility_left) AS kind, size,
        [[(p.x + $half_world) / size, ($half_world - p.y) / size] FOR p IN geometry] AS line
    FROM $facility_layer_build, (SELECT 2 * $half_world / 4096 AS size)
),
segments AS (SELECT kind, size, unnest(line[:-2]) AS a, unnest(line[2:]) AS b FROM in_tile_units),
crossed AS (
    SELECT *, list_sort([0, 1] || flatten([
        [
            (border - a[axis]) / (b[axis] - a[axis])
            FOR border IN range(
                floor(least(a[axis], b[axis]))::INT + 1, ceil(greatest(a[axis], b[axis]))::INT)
        ]
        FOR axis IN [1, 2]
    ])) AS cuts
    FROM segments
),
pieces AS (SELECT *, unnest(cuts[:-2]) AS low, unnest(cuts[2:]) AS high FROM crossed)
SELECT least(floor(a[1] + (b[1] - a[1]) * (low + high) / 2), 4095)::INT AS tile_x,
    least(floor(a[2] + (b[2] - a[2]) * (low + high) / 2), 4095)::INT AS tile_y,
    kind, sum((high - low) * list_distance(a, b) * size) AS total_length
FROM pieces GROUP BY ALL HAVING total_length >= 0.01
