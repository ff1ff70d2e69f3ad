"""Load planning: the table registry and the date window to load for each table."""
