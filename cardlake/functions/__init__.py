"""Column expressions for interpreting transaction fields."""
