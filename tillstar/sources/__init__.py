"""Readers for CSV directories, REST APIs and stored SQL queries."""
