WITH ways_to_stitch AS (
    SELECT osm_id, geometry, true AS directed,
        struct_pack(*COLUMNS('highway|facility|access')) AS fields
    FROM $facilities_on_highways
)
FROM $stitched_chains
