"""Preparing text corpora for language-model training: filters, de-duplication, formatting and tokens."""
