"""Operators for preparing training text: extraction, deduplication, filtering, tokenising and sharding."""
