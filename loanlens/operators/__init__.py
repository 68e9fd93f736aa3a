"""Operators that take DataFrames and column names, independent of storage paths."""
