"""Preparation of training text: filtering, deduplication, encoding and search over document tables."""
