"""Operators for preparing text corpora and embeddings as model training data."""
