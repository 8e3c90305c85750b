"""Operators for preparing language-model training data: deduplication, classification, mixing, packing, archives."""
