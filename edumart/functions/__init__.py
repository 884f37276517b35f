"""Column expressions for strict casts, exact ratios and time-zone-independent date arithmetic."""
