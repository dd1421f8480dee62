"""Readers and writers: Parquet tables, Avro extracts, CSV export files, message streams."""
