"""Star schema tables, loads and maintenance jobs."""
