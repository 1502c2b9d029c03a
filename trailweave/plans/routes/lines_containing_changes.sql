WITH ways_to_place AS $member_net_changes
SELECT line_id, count(DISTINCT osm_id) AS changed_ways FROM $ways_inside_lines GROUP BY ALL
