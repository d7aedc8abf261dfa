"""Partitioning algorithms and metrics for directed graphs stored as edge tables."""
