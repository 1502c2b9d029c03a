WITH resolved AS $side_resolution
SELECT osm_id, l.facility AS facility_left, l.access AS access_left,
    r.facility AS facility_right, r.access AS access_right
FROM (FROM resolved WHERE side = 'left') AS l
FULL JOIN (FROM resolved WHERE side = 'right') AS r USING (osm_id)
