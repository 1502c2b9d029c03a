WITH builds AS (
    SELECT 'before' AS build, line_id, $segment_set AS segments FROM $route_lines_build
    UNION ALL
    SELECT 'after', line_id, $segment_set FROM $route_lines_after_edits
)
SELECT build, line_id, len(segments) AS segment_count
FROM builds QUALIFY count(DISTINCT build) OVER (PARTITION BY segments) = 1
