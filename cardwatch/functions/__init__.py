"""Column expressions for strings, timestamps, amounts and raw feed values."""
