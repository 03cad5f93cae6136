"""Data sources: chain configuration, extract files and chain nodes."""
