FROM $road_access_table WHERE coalesce(facility_left, facility_right) IS NOT NULL
