SELECT date_trunc('hour', requested_at) AS hour_start, layer, zoom, tile_x, tile_y,
    count(*) AS request_count
FROM $requests_with_tile WHERE requested_at IS NOT NULL GROUP BY ALL
