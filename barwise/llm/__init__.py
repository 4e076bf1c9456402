"""Corpus preparation for language-model training: filtering, deduplication, extraction and packing of text."""
