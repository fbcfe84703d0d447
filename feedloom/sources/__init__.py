"""Data sources: stored tables, broker topics, and tables replayed as streams."""
