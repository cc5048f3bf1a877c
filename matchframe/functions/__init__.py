"""Column expressions for odds parsing, seasons, numeric operations and significance tests."""
