WITH route_members AS $route_member_import,
highways AS $highway_import,
roads AS (SELECT osm_id, highway, geometry FROM highways)
FROM $tile_sizes
