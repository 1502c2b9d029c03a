SELECT zoom, tile_x, tile_y, line_id, COLUMNS('bicycle|hiking') FROM $route_tile_contents
