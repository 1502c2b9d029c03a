SELECT layer, zoom, tile_x, tile_y,
    (row_number() OVER (PARTITION BY layer, zoom ORDER BY vertex_count DESC, tile_x, tile_y))::INT
        AS tile_rank,
    feature_count, vertex_count
FROM $tile_sizes QUALIFY tile_rank <= 20
