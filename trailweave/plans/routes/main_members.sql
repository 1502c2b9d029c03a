-- The ways on the main line of a cycling or hiking route, with their level.
SELECT DISTINCT *, $network_level AS level
FROM route_members
WHERE member_type = 1 AND route IN ('bicycle', 'hiking') AND level IS NOT NULL
    AND role IN ('', 'forward', 'backward', 'reverse')
