"""Writers for finished map layers: Parquet, GeoJSON lines and vector tiles."""
