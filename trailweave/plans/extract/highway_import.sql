WITH tagged AS (
    SELECT id AS osm_id, tags['highway'] AS highway, tags['bicycle'] AS bicycle,
        tags['oneway'] AS oneway, tags['oneway:bicycle'] AS oneway_bicycle,
        tags['cycleway'] AS cycleway, tags['cycleway:left'] AS cycleway_left,
        tags['cycleway:right'] AS cycleway_right, tags['cycleway:both'] AS cycleway_both,
        tags['ramp:bicycle'] AS ramp_bicycle, tags['junction'] AS junction
    FROM osm_ways
    WHERE highway IS NOT NULL AND tags['service'] IS DISTINCT FROM 'parking_aisle'
),
filled AS (SELECT osm_id, coalesce(COLUMNS(* EXCLUDE (osm_id)), '') FROM tagged)
SELECT osm_id, geometry, filled.* EXCLUDE (osm_id)
FROM filled JOIN $way_geometry USING (osm_id)
-- The accepted road classes, then the tags that reject a way.
WHERE (junction = 'roundabout' OR highway IN (
        'cycleway', 'residential', 'service', 'track', 'unclassified', 'footway', 'path',
        'tertiary', 'secondary', 'primary', 'living_street', 'steps', 'pedestrian',
        'primary_link', 'secondary_link', 'tertiary_link', 'road', 'bridleway'))
    AND bicycle NOT IN ('no', 'none')
    AND 'separate' NOT IN (cycleway, cycleway_left, cycleway_right, cycleway_both)
    AND highway NOT IN ('motorway', 'motorway_link')
