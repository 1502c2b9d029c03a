-- The width of a pixel at the column zoom.
2 * $half_world / (256 * 2 ** zoom)
