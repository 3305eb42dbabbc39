"""Analysis building blocks: DataFrames in, DataFrames out."""
