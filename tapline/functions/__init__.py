"""Column expressions: weeks, text clean-up, token grammar, CSV and JSON lines."""
