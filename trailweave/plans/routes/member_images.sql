-- The old and new images of the member feed, each once.
WITH sides AS (
    SELECT *, true AS is_old, before AS image FROM member_changes WHERE op IN ('UPDATE', 'DELETE')
    UNION ALL
    SELECT *, false, after FROM member_changes WHERE op IN ('INSERT', 'UPDATE')
)
SELECT DISTINCT seq, is_old, batch_id, relation_id, osm_id, coalesce(image.role, '') AS role,
    member_type, coalesce(image.route, '') AS route, image.geometry AS geometry,
    coalesce(image.ref, '') AS ref, coalesce(image.network, '') AS network,
    coalesce(image.name, '') AS name
FROM sides WHERE image IS NOT NULL
