"""Readers and writers for Parquet tables, GeoJSON files and submission files."""
