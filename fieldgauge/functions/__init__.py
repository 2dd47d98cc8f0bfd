"""Column expressions, and the user functions that SQL can call by name."""
