"""Data I/O: explicit schemas, landing zone files, stored tables and exports."""
