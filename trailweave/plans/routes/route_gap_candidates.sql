WITH loose AS (
    SELECT line_id, side, struct_pack(*COLUMNS('bicycle|hiking')) AS fields,
        geometry[IF(side = 'start', 1, -1)] AS point
    FROM $route_lines_build, (VALUES ('start'), ('end')) AS sides(side)
    QUALIFY count(*) OVER (PARTITION BY fields, point) = 1
)
SELECT a.line_id AS line_a, a.side AS end_a, b.line_id AS line_b, b.side AS end_b,
    sqrt((a.point.x - b.point.x) ** 2 + (a.point.y - b.point.y) ** 2) AS distance
FROM loose AS a JOIN loose AS b ON a.fields IS NOT DISTINCT FROM b.fields
WHERE a.line_id < b.line_id AND distance <= 25
