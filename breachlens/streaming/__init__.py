"""Structured Streaming jobs that keep the clean table, counts, indicators and scores current."""
