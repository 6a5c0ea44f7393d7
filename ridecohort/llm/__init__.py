"""Preparing text corpora for language-model training: filters, duplicates, formats and packing."""
