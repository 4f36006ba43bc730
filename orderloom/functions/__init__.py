"""Column expressions: parsing, money, text and distance."""
