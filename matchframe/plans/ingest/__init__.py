"""Load landed files into stored tables and identify data that still needs to be fetched."""
