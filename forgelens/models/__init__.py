"""Scoring, prediction and clustering models trained on the stored activity data."""
