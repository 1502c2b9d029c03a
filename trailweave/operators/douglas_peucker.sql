-- lines_to_simplify(id, geometry, tolerance, ...) simplified, without those that collapse.
WITH RECURSIVE
vertices AS (
    SELECT id, unnest(geometry) AS p, generate_subscripts(geometry, 1) AS i FROM lines_to_simplify
),
spans(id, tolerance, low, high, a, b) AS (
    SELECT id, tolerance, 1::BIGINT, len(geometry), geometry[1], geometry[-1] FROM lines_to_simplify
    UNION ALL
    SELECT id, tolerance, unnest([low, i]), unnest([i, high]), unnest([a, p]), unnest([p, b])
    FROM (
        SELECT *, $distance_to_segment AS distance
        FROM spans JOIN vertices USING (id)
        WHERE low < i AND i < high
        QUALIFY row_number() OVER (PARTITION BY id, low ORDER BY distance DESC, i) = 1
    )
    WHERE distance > tolerance
),
kept AS (
    SELECT id, list(p ORDER BY i) AS simplified
    FROM vertices SEMI JOIN (SELECT id, unnest([low, high]) AS i FROM spans) USING (id, i)
    GROUP BY id HAVING count(DISTINCT p) > 1
)
SELECT * EXCLUDE (tolerance, simplified) REPLACE (simplified AS geometry)
FROM lines_to_simplify JOIN kept USING (id)
