"""Named jobs over the demand tables: each takes (spark, data_dir) and returns a DataFrame."""
