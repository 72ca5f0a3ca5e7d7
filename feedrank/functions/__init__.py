"""Column expressions: scores, instants and report lines."""
