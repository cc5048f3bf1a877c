"""Reports on data quality and betting market accuracy."""
