"""Column expressions for positions, timestamps and measurements."""
