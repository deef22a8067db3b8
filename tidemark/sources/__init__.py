"""Data sources and storage: input directories, API responses, CSV files and data lake tables."""
