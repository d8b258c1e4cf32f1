"""Continuous ingest of arriving batch files with Structured Streaming."""
