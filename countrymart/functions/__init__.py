"""Column expressions for text cleaning, numeric parsing and exact arithmetic."""
