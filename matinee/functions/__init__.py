"""Column expressions, and conversions between Arrow and NumPy."""
