"""Writers for JSON and CSV exports and for database tables."""
