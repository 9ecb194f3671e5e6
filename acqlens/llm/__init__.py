"""Corpus preparation for language-model training: filters, de-duplication, search, mixing and packing."""
