"""Streaming jobs for individual feeds and tables."""
