WITH allowed AS (
    SELECT osm_id, access AS direction FROM $side_resolution WHERE access != 0
    UNION SELECT osm_id, unnest(IF(access = 1, [1], [1, -1])) FROM $dedicated_cycleways
),
needed AS (
    SELECT relation_id, osm_id,
        unnest(CASE role WHEN '' THEN [1, -1] WHEN 'forward' THEN [1] ELSE [-1] END) AS direction
    FROM $main_members WHERE route = 'bicycle'
)
SELECT DISTINCT relation_id, osm_id, direction,
    CASE WHEN highway IS NULL THEN 'not_imported'
        WHEN osm_id IN (SELECT osm_id FROM allowed) THEN 'wrong_way' ELSE 'no_access' END AS problem,
    highway
FROM needed ANTI JOIN allowed USING (osm_id, direction) LEFT JOIN highways USING (osm_id)
