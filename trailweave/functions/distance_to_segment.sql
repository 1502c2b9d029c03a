-- The distance from the point p to the segment between the points a and b.
CASE
    WHEN (p.x - a.x) * (b.x - a.x) + (p.y - a.y) * (b.y - a.y) <= 0
        THEN sqrt((p.x - a.x) ** 2 + (p.y - a.y) ** 2)
    WHEN (p.x - b.x) * (a.x - b.x) + (p.y - b.y) * (a.y - b.y) <= 0
        THEN sqrt((p.x - b.x) ** 2 + (p.y - b.y) ** 2)
    ELSE abs((p.x - a.x) * (b.y - a.y) - (p.y - a.y) * (b.x - a.x))
        / sqrt((b.x - a.x) ** 2 + (b.y - a.y) ** 2)
END
