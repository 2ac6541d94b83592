"""Preparing text and vectors for training language models: extraction, filtering, deduplication, search, mixing, encoding."""
