SELECT osm_id, side, any_value(facility ORDER BY priority) AS facility,
    any_value(access ORDER BY priority) AS access
FROM $side_candidates GROUP BY ALL
