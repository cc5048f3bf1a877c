"""Generic DataFrame operators with no basketball-specific logic."""
