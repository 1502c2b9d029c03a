SELECT osm_id, side, 4 AS priority, highway,
    IF(is_foot_way AND NOT is_closed, 'pedestrian', NULL) AS facility,
    IF(is_closed, 0, direction) AS access
FROM (SELECT *, highway IN ('pedestrian', 'path', 'footway') AS is_foot_way FROM $road_sides)
WHERE IF(is_foot_way, bicycle IN ('yes', 'designated'), highway != 'steps' OR ramp_bicycle = 'yes')
