"""Operators for preparing large text corpora and embeddings for model training."""
