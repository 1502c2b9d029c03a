WITH ways_to_stitch AS (
    SELECT osm_id, geometry, struct_pack(*COLUMNS('bicycle|hiking')) AS fields, false AS directed
    FROM $route_mode_overlay WHERE $is_sound
)
FROM $stitched_chains
