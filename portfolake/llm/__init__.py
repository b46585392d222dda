"""Preparation of text for training language models: filters, deduplication, conversion and packing."""
