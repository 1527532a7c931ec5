"""Operators that turn a crawled corpus into training data: filters, extraction, deduplication, tokenization, packing."""
