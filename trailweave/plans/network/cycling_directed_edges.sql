WITH allowed AS (
    SELECT osm_id, access AS direction FROM $side_resolution WHERE access != 0
    UNION SELECT osm_id, unnest(IF(access = 1, [1], [1, -1])) FROM $dedicated_cycleways
),
ways AS (
    SELECT DISTINCT osm_id, $without_repeats AS line
    FROM highways SEMI JOIN allowed USING (osm_id) WHERE $is_sound
),
vertices AS (
    SELECT osm_id, len(line) AS size, unnest(line) AS point, generate_subscripts(line, 1) AS place
    FROM ways
),
cuts AS (FROM vertices QUALIFY place IN (1, size) OR count(*) OVER (PARTITION BY point) > 1),
pieces AS (
    SELECT osm_id, (row_number() OVER way - 1)::INT AS edge_index,
        line[place:lead(place) OVER way] AS geometry
    FROM cuts JOIN ways USING (osm_id) WINDOW way AS (PARTITION BY osm_id ORDER BY place)
    QUALIFY place < size
)
SELECT osm_id, edge_index, direction,
    geometry[direction].x AS from_x, geometry[direction].y AS from_y,
    geometry[-direction].x AS to_x, geometry[-direction].y AS to_y, $planar_length AS length
FROM pieces JOIN allowed USING (osm_id)
