SELECT osm_id, side, 0 AS priority, highway, class AS facility, flow AS access
FROM (SELECT *, IF(side = 'left', cycleway_left, cycleway_right) AS value FROM $road_sides)
LEFT JOIN $cycleway_values USING (value)
WHERE value NOT IN ('', 'no', 'none')
