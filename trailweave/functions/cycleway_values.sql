-- The known values of the cycleway tags, with their class and direction.
FROM (VALUES
    ('lane', 'lane', 1), ('shared_lane', 'lane', 1), ('opposite_lane', 'lane', -1),
    ('track', 'track', 1), ('separate', 'track', 1), ('sidepath', 'track', 1),
    ('shoulder', 'track', 1), ('opposite_track', 'track', -1),
    ('share_busway', 'busway', 1), ('opposite_share_busway', 'busway', -1),
    ('opposite', NULL, -1)
) AS known(value, class, flow)
