"""Operators for preparing text corpora: archives, pages, quality, duplicates, tokens, packing."""
