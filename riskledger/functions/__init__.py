"""Column expressions for cleaning and deriving individual fields."""
