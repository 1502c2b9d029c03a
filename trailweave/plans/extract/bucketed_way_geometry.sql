FROM $way_geometry
