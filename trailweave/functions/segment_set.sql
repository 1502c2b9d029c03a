-- The distinct undirected segments of the column geometry, sorted.
list_sort(list_distinct([
    {'a': least(geometry[i], geometry[i + 1]), 'b': greatest(geometry[i], geometry[i + 1])}
    FOR i IN range(1, len(geometry)) IF geometry[i] != geometry[i + 1]
]))
