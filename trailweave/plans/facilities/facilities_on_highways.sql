-- The facility layer where the highways are their own base map.
WITH roads AS (SELECT osm_id, highway, geometry FROM highways)
FROM $facility_layer_build
