"""Data sources and sinks: CSV exports, Parquet directories and JDBC databases."""
