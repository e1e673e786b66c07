"""Validation rules for incoming rows and quarantine handling for invalid ones."""
