"""Readers and writers: landed tables, CSV files and raw release-file lines."""
