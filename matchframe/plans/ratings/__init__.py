"""Per-game team Elo ratings."""
