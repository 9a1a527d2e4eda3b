"""Preparation of training data for language models: deduplication, language ID, mixing, packing, sharding, search."""
