WITH RECURSIVE
islands AS $facility_islands,
pieces AS (
    SELECT osm_id, [from_x, from_y] AS source, [to_x, to_y] AS target, length
    FROM $cycling_directed_edges
),
steps AS (FROM pieces UNION SELECT osm_id, target, source, length FROM pieces),
shores AS (SELECT DISTINCT source AS node, island_id FROM steps JOIN islands USING (osm_id)),
rides(origin, node, distance) USING KEY (origin, node) AS (
    SELECT island_id, node, 0::DOUBLE FROM shores
    UNION ALL
    SELECT changed.origin, target, min(changed.distance + length)
    FROM rides AS changed
    ANTI JOIN shores ON shores.node = changed.node AND shores.island_id != changed.origin
    JOIN steps ON source = changed.node
    LEFT JOIN recurring.rides AS current ON current.node = target AND current.origin = changed.origin
    WHERE changed.distance + length <= 1000
        AND (current.node IS NULL OR changed.distance + length < current.distance)
    GROUP BY changed.origin, target
)
SELECT origin AS island_a, shores.island_id AS island_b, min(distance) AS link_length,
    any_value(a.island_length + b.island_length) AS joined_length
FROM rides JOIN shores USING (node)
JOIN islands AS a ON a.osm_id = origin
JOIN islands AS b ON b.osm_id = shores.island_id
WHERE origin < shores.island_id
GROUP BY ALL
