"""Column expressions and executor-side NumPy helpers for Arrow batches."""
