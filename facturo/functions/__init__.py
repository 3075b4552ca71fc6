"""Column expressions shared by the operators: parsing, rounding, labels, text."""
