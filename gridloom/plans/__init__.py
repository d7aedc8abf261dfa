"""Shared query plan helpers: size checks, skew-resistant joins, ranking and lineage truncation."""
