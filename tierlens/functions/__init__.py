"""Column expressions that depend only on the current row."""
