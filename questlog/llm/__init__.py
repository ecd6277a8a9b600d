"""Operators that turn a text corpus into training data: cleaning, de-duplication, mixing,
formatting and encoding. Each takes DataFrames and returns DataFrames."""
