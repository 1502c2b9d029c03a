WITH features_to_tile AS (
    SELECT * REPLACE (unnest(IF(zoom = 13, [13, 14], [zoom])) AS zoom), 4 AS buffer_pixels
    FROM $route_pyramid_build
)
FROM $tiles_meeting_features
