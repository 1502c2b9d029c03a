-- The level of the column network.
CASE
    WHEN network IN ('icn', 'iwn') THEN 1
    WHEN network IN ('ncn', 'nwn') THEN 2
    WHEN network IN ('rcn', 'rwn') THEN 3
    WHEN network IN ('lcn', 'lwn') THEN 4
END
