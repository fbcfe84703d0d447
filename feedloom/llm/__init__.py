"""Prepare a text corpus for training: label, filter, deduplicate, shard and pack documents.

Operators read the `doc_id` and `text` columns. Row-level operators return every input row with
their output columns added, overwriting any of the same name. Other operators return their own
schema and ignore extra input columns.
"""
