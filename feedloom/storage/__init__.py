"""Stored tables and working folders, on any Hadoop-compatible file system."""
