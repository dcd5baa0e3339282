"""Column expressions for date handling, safe numeric parsing and text tokenization."""
