"""Reusable transformations on typed DataFrames, independent of file locations."""
