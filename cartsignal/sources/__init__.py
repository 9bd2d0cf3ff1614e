"""Readers and writers: the Parquet input tables, CSV exports, score folders and stores."""
