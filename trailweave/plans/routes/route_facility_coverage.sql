WITH ways AS (
    SELECT relation_id, osm_id, max($planar_length) AS length
    FROM $main_members WHERE route = 'bicycle' AND $is_sound GROUP BY ALL
),
classed AS (
    SELECT *, CASE
        WHEN osm_id IN (SELECT osm_id FROM highways WHERE highway = 'cycleway') THEN 'cycleway'
        WHEN osm_id IN (SELECT osm_id FROM $facility_table_build) THEN 'facility'
        WHEN osm_id IN (SELECT osm_id FROM highways) THEN 'plain'
        ELSE 'unknown' END AS kind
    FROM ways
)
SELECT relation_id, count(*) AS way_count, sum(length) AS total_length,
    sum(IF(kind = 'cycleway', length, 0)) AS cycleway_length,
    sum(IF(kind = 'facility', length, 0)) AS facility_length,
    sum(IF(kind = 'plain', length, 0)) AS plain_length,
    sum(IF(kind = 'unknown', length, 0)) AS unknown_length
FROM classed GROUP BY relation_id
