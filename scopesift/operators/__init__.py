"""Transformations from DataFrames to DataFrames or fitted models. None of them takes a file path."""
