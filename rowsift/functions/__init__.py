"""Column expressions: parsing and normalising dirty text, seeded row selection."""
