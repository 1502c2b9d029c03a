WITH features AS $facilities_on_highways,
vertices AS (SELECT DISTINCT osm_id, unnest(geometry) AS point FROM features),
undirected_links AS (
    SELECT DISTINCT a.osm_id AS node, b.osm_id AS neighbour
    FROM vertices AS a JOIN vertices AS b USING (point)
)
SELECT osm_id, label AS island_id, count(*) OVER island AS island_ways,
    sum($planar_length) OVER island AS island_length
FROM features JOIN $least_connected_node ON node = osm_id
WINDOW island AS (PARTITION BY label)
