"""Column expressions for parsing, cleaning, formatting and regression."""
