"""Preparing text for language-model training: extraction, deduplication, selection, packing."""
