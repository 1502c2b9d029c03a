WITH asked AS (
    SELECT request_id, requested_at, bbox, 16 * $pixel_size AS buffer
    FROM $valid_requests WHERE layer = 'facility' AND zoom >= 11
),
boxes AS (SELECT seq, $bounding_box AS box FROM $highway_images WHERE $is_sound)
SELECT DISTINCT request_id, seq, osm_id,
    (epoch_us(requested_at) - epoch_us(changed_at)) // 1000000 AS stale_seconds
FROM highway_changes
JOIN boxes USING (seq)
JOIN asked ON changed_at <= requested_at AND requested_at < received_at
WHERE box.xmin <= bbox.xmax + buffer AND box.xmax >= bbox.xmin - buffer
    AND box.ymin <= bbox.ymax + buffer AND box.ymax >= bbox.ymin - buffer
