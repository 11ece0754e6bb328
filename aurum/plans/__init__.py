"""The analyses, each a function from input DataFrames to a result DataFrame."""
