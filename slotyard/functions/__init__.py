"""Column expressions: slot names, strict number typing and JSON records."""
