"""Storage layer: output directories, tables with upsert support, and scratch space."""
