-- The column geometry without consecutive repeated vertices.
list_filter(geometry, lambda p, i: i = 1 OR p != geometry[i - 1])
