"""Preparing text for language-model training: deduplication, filtering,
tokenizing, packing, sharding and archiving of large document tables."""
