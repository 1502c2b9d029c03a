SELECT DISTINCT osm_id, geometry, IF(oneway = 'yes' OR junction = 'roundabout', 1, NULL) AS access
FROM highways WHERE highway = 'cycleway'
