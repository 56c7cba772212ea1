"""Operators for preparing language-model training text: filters, deduplication, mixing, tokens, search."""
