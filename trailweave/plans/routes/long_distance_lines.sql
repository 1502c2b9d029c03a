FROM $route_lines_build
WHERE least(bicycle_network, hiking_network) <= 2 AND $planar_length > 2000
