"""Clean and validate raw games, statistics and betting lines."""
