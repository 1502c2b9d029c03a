WITH per_way AS (
    SELECT osm_id, first(best) FILTER (route = 'bicycle') AS b,
        first(best) FILTER (route = 'hiking') AS h
    FROM $best_route_per_way AS best GROUP BY osm_id
)
SELECT osm_id, coalesce(b.geometry, h.geometry) AS geometry,
    b.network AS bicycle_network, b.name AS bicycle_name, b.ref AS bicycle_ref,
    h.network AS hiking_network, h.name AS hiking_name, h.ref AS hiking_ref
FROM per_way
