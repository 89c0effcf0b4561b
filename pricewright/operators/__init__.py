"""DataFrame operators that profile, clean, enrich and split a table."""
