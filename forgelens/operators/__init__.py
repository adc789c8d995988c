"""Relational and graph operators that stay parallel under key skew."""
