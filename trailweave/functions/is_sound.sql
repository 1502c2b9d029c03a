-- Whether the column geometry can be drawn.
coalesce(
    len([p FOR p IN geometry IF p != geometry[1]]) > 0 AND list_bool_and([
        coalesce(abs(p.x) <= 20037508.34278925 AND abs(p.y) <= 20037508.34278925, false)
        FOR p IN geometry
    ]),
    false
)
