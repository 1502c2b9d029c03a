SELECT osm_id, route, relation_id, level AS network, name, ref, geometry
FROM $main_members
QUALIFY row_number() OVER (PARTITION BY osm_id, route ORDER BY level, relation_id, role) = 1
