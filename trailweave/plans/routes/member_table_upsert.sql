SELECT relation_id, osm_id, role, member_type, route, geometry, ref, network, name
FROM (SELECT *, false AS is_old FROM route_members UNION ALL BY NAME FROM $member_images)
QUALIFY NOT is_old AND 1 = row_number() OVER (
    PARTITION BY relation_id, osm_id, role, member_type ORDER BY seq DESC NULLS LAST, is_old
)
