"""Operators for preparing language-model training text: filters, deduplication, scoring, encoding."""
