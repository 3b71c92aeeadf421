"""Column expressions: parsing, time, the geohash grid, distances and map shading."""
