"""Column expressions: strict string parsing, UTC arithmetic and business rules."""
