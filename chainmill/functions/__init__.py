"""Column expressions for 256-bit integers, ABI decoding, UTC dates and display formatting."""
