"""Corpus operators: filtering, deduplication, mixing and encoding of training text."""
