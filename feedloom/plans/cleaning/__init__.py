"""Clean landing tables and report on the dropped records."""
