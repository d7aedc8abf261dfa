"""Linear algebra on sparse matrices stored as tables of `(i, j, v)` entries (COO format)."""
