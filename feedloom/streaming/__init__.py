"""Structured Streaming jobs. Each can run on a trigger, or drain its backlog and stop."""
