"""Readers and writers for Parquet, raw text, LibSVM, JDBC and the shared scratch folder."""
