WITH edited AS $highway_table_upsert
SELECT *, osm_id IN (SELECT osm_id FROM $highway_images) AS refreshed
FROM (WITH highways AS (FROM edited) FROM $facility_table_build)
