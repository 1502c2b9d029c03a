WITH lines AS (
    SELECT line_id, min(zoom) AS zoom, COLUMNS('bicycle|hiking')::VARCHAR
    FROM $route_pyramid_build GROUP BY ALL
),
facilities AS (SELECT COLUMNS('highway|facility|access')::VARCHAR FROM $facility_layer_build),
cells AS (
    SELECT 'route' AS layer, field, value, zoom
    FROM (UNPIVOT lines ON COLUMNS('bicycle|hiking') INTO NAME field VALUE value)
    UNION ALL
    SELECT 'facility', field, value, 11
    FROM (UNPIVOT facilities ON COLUMNS(*) INTO NAME field VALUE value)
)
SELECT layer, field, value, count(*) AS feature_count, min(zoom) AS min_zoom, CASE
    WHEN field LIKE '%network' THEN value IN ('1', '2', '3', '4')
    WHEN field LIKE 'facility%' THEN value IN ('lane', 'track', 'busway', 'cycleway')
    WHEN field LIKE 'access%' THEN value IN ('1', '-1') END AS declared
FROM cells GROUP BY layer, field, value
