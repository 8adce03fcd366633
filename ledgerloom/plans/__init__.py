"""Lazy transformations for the core reports. Each takes DataFrames and returns one DataFrame."""
