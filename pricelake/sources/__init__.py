"""Sources: the landing tables and readers for feed files."""
