WITH diffs AS (FROM osm_diffs),
maps AS MATERIALIZED (
    SELECT 0 AS release_no, *
    FROM (WITH osm_diffs AS (FROM diffs WHERE false) FROM $edited_map_features)
    UNION ALL
    SELECT 1 AS release_no, *
    FROM (WITH osm_diffs AS (FROM diffs WHERE received_at < '2024-03-11') FROM $edited_map_features)
    UNION ALL
    SELECT 2 AS release_no, *
    FROM (WITH osm_diffs AS (FROM diffs WHERE received_at < '2024-03-18') FROM $edited_map_features)
    UNION ALL
    SELECT 3 AS release_no, *
    FROM (WITH osm_diffs AS (FROM diffs WHERE received_at < '2024-03-25') FROM $edited_map_features)
    UNION ALL
    SELECT 4 AS release_no, *
    FROM (WITH osm_diffs AS (FROM diffs WHERE true) FROM $edited_map_features)
),
earlier AS (SELECT * REPLACE (release_no + 1 AS release_no) FROM maps WHERE release_no < 4),
changes AS (
    SELECT 'INSERT' AS op, * FROM maps ANTI JOIN earlier USING (release_no, layer, feature_id)
    UNION ALL
    SELECT 'DELETE', * FROM earlier ANTI JOIN maps USING (release_no, layer, feature_id)
    UNION ALL
    SELECT 'UPDATE', * FROM (FROM maps EXCEPT FROM earlier)
    SEMI JOIN earlier USING (release_no, layer, feature_id)
)
SELECT release_no, layer, feature_id, * EXCLUDE (release_no, layer, feature_id) FROM changes
