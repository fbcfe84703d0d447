"""Reports on feeds and their ingest jobs. Each report takes DataFrames and returns a DataFrame."""
