"""Business metrics computed from cleaned feeds."""
