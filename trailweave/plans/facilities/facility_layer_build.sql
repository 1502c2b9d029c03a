FROM (
    SELECT osm_id, geometry, 'cycleway' AS highway, 'cycleway' AS facility, access
    FROM $dedicated_cycleways
    UNION ALL BY NAME
    SELECT DISTINCT * FROM $facility_table_build JOIN roads USING (osm_id)
)
WHERE $is_sound
