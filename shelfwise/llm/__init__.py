"""Preparation of language-model training data: archives, cleaning, deduplication, scoring and packing."""
