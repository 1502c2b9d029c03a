-- The length of the column geometry.
list_sum([
    sqrt((geometry[i + 1].x - geometry[i].x) ** 2 + (geometry[i + 1].y - geometry[i].y) ** 2)
    FOR i IN range(1, len(geometry))
])
