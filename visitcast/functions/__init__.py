"""Column expressions for time-zone-independent timestamps, strict text parsing, numbers and loosely typed JSON."""
