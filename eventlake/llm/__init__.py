"""Operators for preparing language-model training data: filters, extraction, deduplication, mixing and sharding."""
