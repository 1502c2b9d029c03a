-- The features of both layers, in full detail, after the diffs.
WITH elements AS $edited_elements
FROM (
    WITH osm_nodes AS (FROM elements WHERE element_type = 0),
    osm_ways AS (FROM elements WHERE element_type = 1),
    osm_relations AS (FROM elements WHERE element_type = 2)
    SELECT 'route' AS layer, line_id AS feature_id, * EXCLUDE (line_id, way_ids)
    FROM (WITH route_members AS $route_member_import FROM $route_lines_build)
    UNION ALL BY NAME
    SELECT 'facility' AS layer, osm_id AS feature_id, * EXCLUDE (osm_id)
    FROM $extract_to_facility_layer
)
