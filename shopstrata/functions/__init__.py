"""Column expressions for type conversions, business measures, address normalization and distances."""
