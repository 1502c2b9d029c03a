WITH z13 AS (
    SELECT 13 AS zoom, line_id AS id, * EXCLUDE (line_id, way_ids) FROM $route_lines_build
),
z12 AS (WITH finer_zoom AS (FROM z13) FROM $coarser_zoom),
z11 AS (WITH finer_zoom AS (FROM z12) FROM $coarser_zoom),
z10 AS (WITH finer_zoom AS (FROM z11) FROM $coarser_zoom),
z9 AS (WITH finer_zoom AS (FROM z10) FROM $coarser_zoom),
z8 AS (WITH finer_zoom AS (FROM z9) FROM $coarser_zoom),
z7 AS (WITH finer_zoom AS (FROM z8) FROM $coarser_zoom),
z6 AS (WITH finer_zoom AS (FROM z7) FROM $coarser_zoom),
z5 AS (WITH finer_zoom AS (FROM z6) FROM $coarser_zoom),
z4 AS (WITH finer_zoom AS (FROM z5) FROM $coarser_zoom)
SELECT * RENAME (id AS line_id) FROM (
    FROM z13 UNION ALL FROM z12 UNION ALL FROM z11 UNION ALL FROM z10 UNION ALL FROM z9
    UNION ALL FROM z8 UNION ALL FROM z7 UNION ALL FROM z6 UNION ALL FROM z5 UNION ALL FROM z4
)
