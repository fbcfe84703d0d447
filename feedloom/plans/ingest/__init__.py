"""The main ingest job and its variants."""
