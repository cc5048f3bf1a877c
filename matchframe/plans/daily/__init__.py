"""Daily jobs that score a day's fixtures and log the predictions."""
