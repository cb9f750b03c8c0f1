"""Readers for stored tables, delimited text, zip archives and shapefiles."""
