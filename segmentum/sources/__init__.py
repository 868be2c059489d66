"""Schemas, readers and writers, load checks and published tables of the retail data."""
