"""Column expressions for parsing loosely typed source values."""
