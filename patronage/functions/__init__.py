"""Column expressions for dates, money and deterministic random draws."""
