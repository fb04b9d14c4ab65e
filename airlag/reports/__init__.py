"""Reports on the data and the models. Each takes DataFrames and returns a DataFrame."""
