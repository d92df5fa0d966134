"""Column expressions for price bands, keys, time arithmetic, text and vectors."""
