"""Visit analyses, each implemented as a function from DataFrames to a DataFrame."""
