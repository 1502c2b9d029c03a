SELECT * EXCLUDE (seq) FROM $member_change_compaction
WHERE role IN ('', 'forward', 'backward', 'reverse')
QUALIFY 1 = count(*) OVER (
    PARTITION BY batch_id, relation_id, osm_id, role, route, geometry, ref, network, name
)
