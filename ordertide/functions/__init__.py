"""Column expressions for JSON decoding and encoding, order timestamps and line totals."""
