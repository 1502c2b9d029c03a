-- Half the width of the map, in Mercator units.
2.003750834278925e7
