"""Score, win and cover models: inputs, feature selection, training and backtests."""
