"""Column expressions: each takes columns and returns a column, without a shuffle or Python."""
