"""Operators for preparing language-model training text: similarity joins, filters, tokenizers, archives, search."""
