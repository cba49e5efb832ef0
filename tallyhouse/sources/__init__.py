"""Data sources and sinks: landing files, Parquet folders, the warehouse and SQL databases."""
