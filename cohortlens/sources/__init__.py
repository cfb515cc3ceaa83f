"""Input tables, stored tables and their checks."""
