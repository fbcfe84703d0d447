"""Batch jobs that write tables. Each can be rerun against the same output path."""
