-- Works out every way's row in every state, then looks for the changes.
WITH batches AS (SELECT batch_id AS state FROM highway_changes UNION SELECT NULL),
versions AS MATERIALIZED (
    SELECT *, row_number() OVER () AS version_id
    FROM (SELECT DISTINCT *, false AS is_old FROM highways UNION ALL BY NAME FROM $highway_images)
),
facilities AS (
    WITH highways AS (SELECT * REPLACE (version_id AS osm_id) FROM versions WHERE NOT is_old)
    SELECT osm_id AS version_id, struct_pack(*COLUMNS('left|right')) AS sides
    FROM $facility_table_build
),
states AS (
    SELECT osm_id, state, first(version_id ORDER BY seq DESC NULLS LAST, is_old) AS version_id
    FROM versions JOIN batches ON batch_id IS NULL OR batch_id <= state GROUP BY ALL
),
changes AS (
    FROM states LEFT JOIN facilities USING (version_id)
    QUALIFY sides IS DISTINCT FROM lag(sides) OVER (PARTITION BY osm_id ORDER BY state NULLS FIRST)
),
runs AS (
    SELECT *, lead(state) OVER (PARTITION BY osm_id ORDER BY state NULLS FIRST) AS to_batch
    FROM changes QUALIFY sides IS NOT NULL
)
SELECT osm_id, (row_number() OVER (PARTITION BY osm_id ORDER BY state NULLS FIRST))::INT AS version,
    state AS from_batch, to_batch, sides.*
FROM runs
