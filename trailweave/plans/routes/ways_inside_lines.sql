-- Each row of ways_to_place once for every merged line that has all its segments.
WITH shapes AS (SELECT DISTINCT geometry FROM ways_to_place WHERE $is_sound),
needed AS (SELECT geometry, len($segment_set) AS due, unnest($segment_set) AS segment FROM shapes),
drawn AS (SELECT line_id, unnest($segment_set) AS segment FROM $route_lines_build),
inside AS (
    SELECT line_id, geometry FROM needed JOIN drawn USING (segment)
    GROUP BY ALL HAVING count(*) = max(due)
)
SELECT line_id, ways_to_place.* FROM ways_to_place JOIN inside USING (geometry)
