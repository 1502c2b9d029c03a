SELECT line_id,
    [[degrees(p.x / 6378137), degrees(atan(sinh(p.y / 6378137)))] FOR p IN geometry] AS coordinates,
    COLUMNS('bicycle|hiking')
FROM $route_lines_build
