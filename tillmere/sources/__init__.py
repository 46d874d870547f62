"""Data sources and sinks: CSV input files, Parquet tables, the catalog, exports and scratch storage."""
