"""Monitoring for topics, watermarks and running jobs."""
