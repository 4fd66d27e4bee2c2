"""Data sources and sinks: Parquet tables, CSV capture files and keyed output tables."""
