WITH edited AS $highway_table_upsert
FROM (WITH highways AS (FROM edited) FROM $facility_layer_build)
