"""Readers and writers for Parquet inputs, CSV landing files and exports, catalog tables and scratch storage."""
