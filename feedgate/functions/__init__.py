"""Column expressions: JSON handling and contract compilation."""
