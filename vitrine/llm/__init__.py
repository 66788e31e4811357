"""Preparation of training text: fingerprints, deduplication, filters, mixing and encoding."""
