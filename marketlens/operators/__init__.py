"""DataFrame -> DataFrame operators. They take DataFrames and column names and know nothing of paths."""
