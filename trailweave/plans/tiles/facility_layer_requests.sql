WITH asked AS (SELECT *, 16 * $pixel_size AS buffer FROM $valid_requests WHERE layer = 'facility'),
stored AS (SELECT osm_id, $bounding_box AS box FROM $facility_layer_build),
found AS (
    SELECT request_id, osm_id FROM asked JOIN stored
        ON box.xmin <= bbox.xmax + buffer AND box.xmax >= bbox.xmin - buffer
        AND box.ymin <= bbox.ymax + buffer AND box.ymax >= bbox.ymin - buffer
    WHERE zoom >= 11
)
SELECT request_id, zoom, count(osm_id) AS feature_count,
    list_sort(list_distinct(list(osm_id))) AS osm_ids
FROM asked LEFT JOIN found USING (request_id) GROUP BY ALL
