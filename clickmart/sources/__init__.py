"""Readers and writers: raw tables, CSV files, JDBC, ingestion and catalog unions."""
