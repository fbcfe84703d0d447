"""Jobs that parse raw messages into typed records and dead letters."""
