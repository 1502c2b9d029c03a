SELECT asked::INT AS zoom, geometry, COLUMNS('bicycle|hiking')
FROM (SELECT *, $bounding_box AS box FROM $route_pyramid_build) AS stored
JOIN range(3, 15) AS zooms(asked) ON stored.zoom = least(asked, 13)
WHERE box.xmin <= 13000 AND box.xmax >= -3000 AND box.ymin <= 6013000 AND box.ymax >= 5997000
