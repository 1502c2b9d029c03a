WITH elements AS $edited_elements,
old AS $highway_import,
new AS (
    WITH osm_nodes AS (FROM elements WHERE element_type = 0),
    osm_ways AS (FROM elements WHERE element_type = 1)
    FROM $highway_import
)
SELECT 'INSERT' AS op, * FROM new ANTI JOIN old USING (osm_id)
UNION ALL SELECT 'DELETE', * FROM old ANTI JOIN new USING (osm_id)
UNION ALL SELECT 'UPDATE', * FROM (FROM new EXCEPT FROM old) SEMI JOIN old USING (osm_id)
