SELECT * EXCLUDE (seq, batch_id, op, is_old)
FROM (SELECT *, false AS is_old FROM highways UNION ALL BY NAME FROM $highway_images)
QUALIFY NOT is_old
    AND row_number() OVER (PARTITION BY osm_id ORDER BY seq DESC NULLS LAST, is_old) = 1
