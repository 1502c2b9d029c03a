WITH before AS (
    WITH roads AS (SELECT osm_id, highway, geometry FROM highways) FROM $facility_layer_build
),
after AS $facility_layer_refresh
SELECT 'removed' AS change, * FROM (FROM before EXCEPT FROM after)
UNION ALL
SELECT 'added', * FROM (FROM after EXCEPT FROM before)
