"""Normalised sales data: five tables with primary key, foreign key and check constraints."""
