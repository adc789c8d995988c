"""Ingestion of hourly files, JSON lines and validated events into the store."""
