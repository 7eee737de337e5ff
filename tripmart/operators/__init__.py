"""Generic star-schema operators: DataFrames in, DataFrames out, column names as arguments."""
