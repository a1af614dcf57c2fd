"""Data sources and sinks: landing zones, Parquet tables and temporary storage."""
