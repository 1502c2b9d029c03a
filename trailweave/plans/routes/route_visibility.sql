WITH contests AS (
    SELECT member.relation_id, route, best.relation_id AS winner, count(DISTINCT osm_id) AS ways
    FROM $main_members AS member JOIN $best_route_per_way AS best USING (osm_id, route)
    GROUP BY ALL
)
SELECT relation_id, route, sum(ways)::BIGINT AS way_count,
    coalesce(max(ways) FILTER (winner = relation_id), 0) AS shown_ways,
    first(winner ORDER BY ways DESC, winner) FILTER (winner != relation_id) AS top_rival,
    coalesce(max(ways) FILTER (winner != relation_id), 0) AS rival_ways
FROM contests GROUP BY ALL
