SELECT DISTINCT * REPLACE (zoom::INT AS zoom) FROM (
    SELECT *, try(floor(log2(559082264.028 / scale_denominator) + 0.5)) AS zoom FROM tile_requests
)
WHERE layer IN ('route', 'facility') AND zoom BETWEEN 0 AND 22
    AND isfinite(bbox.xmin) AND isfinite(bbox.ymin) AND isfinite(bbox.xmax) AND isfinite(bbox.ymax)
    AND bbox.xmin <= bbox.xmax AND bbox.ymin <= bbox.ymax
