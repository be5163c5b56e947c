"""Column expressions for monetary amounts, timestamp arithmetic and strict parsing of raw text."""
