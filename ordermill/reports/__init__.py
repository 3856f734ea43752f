"""Reports on raw rows and clean orders. Each takes DataFrames and returns a DataFrame."""
