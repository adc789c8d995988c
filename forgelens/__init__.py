"""Ingest and analyze public activity and collaboration data from a code-hosting site with Spark."""

__version__ = "0.1.0"
