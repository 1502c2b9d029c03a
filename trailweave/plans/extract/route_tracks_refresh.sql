WITH elements AS $edited_elements
FROM (
    WITH osm_nodes AS (FROM elements WHERE element_type = 0),
    osm_ways AS (FROM elements WHERE element_type = 1),
    osm_relations AS (FROM elements WHERE element_type = 2)
    FROM $route_tracks
)
