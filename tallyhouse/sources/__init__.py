"""Data sources and sinks: CSV extracts, uploads, Parquet folders and the warehouse."""
