"""Storage layer: table definitions and publishing tables as Parquet folders."""
