"""Operators that prepare text for language-model training: filters, deduplication, tokenizing, packing."""
