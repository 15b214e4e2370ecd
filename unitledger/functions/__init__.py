"""Column expressions for parsing and formatting source system and distributor values."""
