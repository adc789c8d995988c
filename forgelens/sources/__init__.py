"""Readers for stored tables and gzipped hourly files."""
