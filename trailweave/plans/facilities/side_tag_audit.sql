WITH tags AS (
    SELECT DISTINCT osm_id, highway, cycleway_both,
        unnest(['cycleway', 'cycleway_left', 'cycleway_right', 'cycleway_both']) AS tag,
        unnest([cycleway, cycleway_left, cycleway_right, cycleway_both]) AS value
    FROM highways
)
SELECT osm_id, tag, 'unknown_value' AS problem, value
FROM tags ANTI JOIN $cycleway_values USING (value) WHERE value NOT IN ('', 'no', 'none')
UNION ALL
SELECT osm_id, tag, 'on_cycleway', value
FROM tags SEMI JOIN $cycleway_values USING (value) WHERE highway = 'cycleway'
UNION ALL
SELECT osm_id, tag, 'shadowed', value FROM tags
WHERE highway != 'cycleway' AND tag = 'cycleway' AND value != '' AND cycleway_both != ''
    AND value != cycleway_both
UNION ALL
SELECT osm_id, tag, 'ignored_no', value FROM tags JOIN $side_resolution USING (osm_id)
WHERE tag = 'cycleway_' || side AND value IN ('no', 'none')
    AND facility IN ('lane', 'track', 'busway')
