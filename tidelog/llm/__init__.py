"""Operators for preparing training text, and searches over texts and embeddings."""
