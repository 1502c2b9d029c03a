SELECT unnest([11, 14]) AS zoom, * EXCLUDE (box)
FROM (SELECT *, $bounding_box AS box FROM $facility_layer_build)
WHERE box.xmin <= 13000 AND box.xmax >= -3000 AND box.ymin <= 6013000 AND box.ymax >= 5997000
