SELECT batch_id, is_old, seq, relation_id, osm_id, role, route, geometry, ref, network, name
FROM $member_images
WHERE member_type = 1
WINDOW membership AS (PARTITION BY batch_id, relation_id, osm_id, role ORDER BY seq, NOT is_old)
QUALIFY IF(is_old, lag(seq) OVER membership, lead(seq) OVER membership) IS NULL
