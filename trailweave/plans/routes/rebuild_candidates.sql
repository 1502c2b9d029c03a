SELECT * EXCLUDE (batch_id, is_old) FROM $member_net_changes WHERE NOT is_old
UNION
SELECT route_members.* EXCLUDE (member_type)
FROM route_members
JOIN $members_within_lines USING (relation_id, osm_id, role)
JOIN $lines_containing_changes USING (line_id)
WHERE member_type = 1
