"""Readers and writers: Parquet tables, CSV exports, JDBC, the dictionary, reject messages."""
