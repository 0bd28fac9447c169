"""Data sources: CSV files in the landing area and snapshots of the pipeline's tables."""
