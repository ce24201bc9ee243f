"""Plans: the jobs a user runs, each a DataFrame plan over the landing tables."""
