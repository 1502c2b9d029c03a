WITH events AS (
    SELECT seq, osm_id, op, first(content) FILTER (is_old) AS old,
        first(content) FILTER (NOT is_old) AS new
    FROM (
        SELECT *, struct_pack(*COLUMNS(* EXCLUDE (seq, batch_id, op, is_old, osm_id))) AS content
        FROM $highway_images
    )
    GROUP BY ALL
),
stored AS (
    SELECT DISTINCT osm_id, struct_pack(*COLUMNS(* EXCLUDE (osm_id))) AS content FROM highways
),
sequenced AS (
    SELECT *, IF(row_number() OVER way = 1, content, lag(new) OVER way) AS prior
    FROM events LEFT JOIN stored USING (osm_id) WINDOW way AS (PARTITION BY osm_id ORDER BY seq)
)
SELECT seq, osm_id, op, CASE
    WHEN op = 'INSERT' AND prior IS NOT NULL THEN 'already_exists'
    WHEN op != 'INSERT' AND prior IS NULL THEN 'missing_row'
    WHEN old IS NOT NULL AND old IS DISTINCT FROM prior THEN 'stale_before' END AS problem
FROM sequenced WHERE problem IS NOT NULL
