SELECT zoom, line_id, chunk_no, geometry[256 * chunk_no + 1:256 * chunk_no + 257] AS geometry,
    * EXCLUDE (zoom, line_id, chunk_no, geometry)
FROM (SELECT *, unnest(range((len(geometry) - 2) // 256 + 1)) AS chunk_no FROM $route_pyramid_build)
