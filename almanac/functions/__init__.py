"""Column expressions: strict date parsing, number parsing and rounding, labels."""
