WITH features AS (SELECT *, $bounding_box AS bbox, $planar_length AS length FROM $map_states)
SELECT releases.release_no, layers.layer, asked::INT AS zoom, count(geometry) AS feature_count,
    coalesce(sum(len(geometry)), 0)::BIGINT AS vertex_count, coalesce(sum(length), 0) AS total_length,
    min(bbox.xmin) AS xmin, min(bbox.ymin) AS ymin, max(bbox.xmax) AS xmax, max(bbox.ymax) AS ymax
FROM (VALUES (0), (1)) AS releases(release_no)
CROSS JOIN (VALUES ('route', 13), ('facility', 11)) AS layers(layer, detail_zoom)
CROSS JOIN range(15) AS zooms(asked)
LEFT JOIN features ON features.release_no = releases.release_no AND features.layer = layers.layer
    AND features.zoom = least(asked, detail_zoom)
GROUP BY ALL
