SELECT osm_id, side, 3 AS priority, highway, class AS facility, abs(flow) * direction AS access
FROM (SELECT *, coalesce(nullif(cycleway_both, ''), cycleway) AS tag FROM $road_sides)
LEFT JOIN $cycleway_values ON value = tag AND (flow = direction OR side = 'left' AND NOT is_closed)
WHERE tag NOT IN ('', 'no', 'none')
