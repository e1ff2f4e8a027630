"""Readers and sinks: declared schemas, Parquet tables, text files and output directories."""
