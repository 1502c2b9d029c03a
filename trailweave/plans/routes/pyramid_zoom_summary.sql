WITH totals AS (
    SELECT zoom, least(bicycle_network, hiking_network) AS level, count(*) AS line_count,
        sum(len(geometry))::BIGINT AS vertex_count, sum($planar_length) AS total_length
    FROM $route_pyramid_build GROUP BY ALL
)
SELECT totals.*, totals.total_length / detail.total_length AS length_share
FROM totals JOIN totals AS detail ON detail.level = totals.level AND detail.zoom = 13
