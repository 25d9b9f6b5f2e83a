"""Preparation of language-model training text: filtering, deduplication, scoring, packing and storage."""
