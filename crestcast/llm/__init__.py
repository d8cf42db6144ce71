"""Prepare a text corpus for language-model training: filter, deduplicate, tokenize and pack it."""
