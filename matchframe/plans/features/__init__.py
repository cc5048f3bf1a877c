"""Point-in-time team features, built from data available before each game or fixture."""
