WITH on_sphere AS (
    SELECT *, [
        [cos(p.x / 6378137) / cosh(p.y / 6378137), sin(p.x / 6378137) / cosh(p.y / 6378137),
            tanh(p.y / 6378137)]
        FOR p IN geometry
    ] AS unit
    FROM $best_route_per_way WHERE $is_sound
)
SELECT route, network, count(*) AS way_count, count(DISTINCT relation_id) AS relation_count,
    sum($planar_length) AS map_length,
    6378.137 * sum(list_sum([
        2 * asin(least(1, list_distance(unit[i], unit[i + 1]) / 2)) FOR i IN range(1, len(unit))
    ])) AS ground_km
FROM on_sphere GROUP BY route, network
