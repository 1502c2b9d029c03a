-- The maximal straight stretches of drawings(drawing, geometry), as stored and on a grid of 64.
-- Coordinates become integers by a factor of 2^80. A straight line is known by its direction in
-- lowest terms and by its offset, which is taken modulo the prime 2^61 - 1 so that it fits.
WITH snapped AS (
    SELECT grid, drawing, if(grid = 0, geometry,
        [{'x': floor(p.x / 64 + 0.5) * 64, 'y': floor(p.y / 64 + 0.5) * 64} FOR p IN geometry]
    ) AS geometry
    FROM drawings, (VALUES (0), (64)) AS grids(grid) WHERE $is_sound
),
segments AS (
    SELECT grid, drawing, it.a, it.b, (it.a.x * 2 ** 80)::HUGEINT AS x, (it.a.y * 2 ** 80)::HUGEINT AS y,
        (it.b.x * 2 ** 80)::HUGEINT - x AS dx, (it.b.y * 2 ** 80)::HUGEINT - y AS dy,
        2305843009213693951 AS prime
    FROM (SELECT grid, drawing, unnest($segment_set) AS it FROM snapped)
),
carried AS (
    SELECT *, dx // gcd(dx, dy) AS p, dy // gcd(dx, dy) AS q,
        [p, q, (((q % prime) * (x % prime) - (p % prime) * (y % prime)) % prime + prime) % prime]
            AS carrier
    FROM segments
),
numbered AS (
    SELECT *, count(*) FILTER (reached < a) OVER (PARTITION BY grid, drawing, carrier ORDER BY a, b)
        AS gaps
    FROM (
        SELECT *, max(b) OVER (PARTITION BY grid, drawing, carrier ORDER BY a, b
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
        FROM carried
    )
)
SELECT grid, drawing, carrier, min(a) AS a, max(b) AS b,
    count(*) OVER (PARTITION BY grid, drawing) AS stretch_count
FROM numbered GROUP BY grid, drawing, carrier, gaps
