WITH line AS (
    WITH drawings AS (SELECT line_id AS drawing, geometry FROM $route_lines_build)
    FROM $straight_stretches
),
road AS (WITH drawings AS (SELECT osm_id AS drawing, geometry FROM roads) FROM $straight_stretches),
shared AS (
    SELECT grid, line, road, greatest(line.a, road.a) AS low, least(line.b, road.b) AS high
    FROM line JOIN road USING (grid, carrier)
)
SELECT grid, line.drawing AS line_id, road.drawing AS osm_id,
    sum(sqrt((high.x - low.x) ** 2 + (high.y - low.y) ** 2)) AS shared_length,
    count(*) FILTER (low = road.a AND high = road.b) = max(road.stretch_count) AS line_contains,
    count(*) FILTER (low = line.a AND high = line.b) = max(line.stretch_count) AS road_contains
FROM shared WHERE low < high GROUP BY ALL
