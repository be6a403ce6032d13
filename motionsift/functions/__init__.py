"""Column expressions and NumPy helpers that operate on a single value or batch."""
