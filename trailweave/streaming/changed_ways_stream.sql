SELECT batch_id, osm_id, count(DISTINCT seq) AS edit_count, max(seq) AS last_seq
FROM $highway_images GROUP BY ALL
