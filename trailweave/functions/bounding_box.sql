-- The box of the column geometry.
{
    'xmin': list_min([p.x FOR p IN geometry]), 'ymin': list_min([p.y FOR p IN geometry]),
    'xmax': list_max([p.x FOR p IN geometry]), 'ymax': list_max([p.y FOR p IN geometry])
}
