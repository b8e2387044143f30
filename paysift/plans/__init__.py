"""Named jobs over the stored tables: each takes (spark, data_dir) and returns a DataFrame."""
