"""Column expressions: dates, numbers, field parsing and the alert rules."""
