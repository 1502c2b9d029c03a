-- Each road once per side, and whether that side is the left of a one-way street.
SELECT DISTINCT *,
    side = 'left' AND oneway_bicycle != 'no' AND (oneway = 'yes' OR junction = 'roundabout')
        AS is_closed
FROM highways, (VALUES ('left', -1), ('right', 1)) AS sides(side, direction)
WHERE highway != 'cycleway'
