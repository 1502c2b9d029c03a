WITH ways_to_place AS (FROM route_members WHERE member_type = 1)
SELECT DISTINCT line_id, relation_id, osm_id, role FROM $ways_inside_lines
