"""Column expressions for serial numbers, strings, UTC dates and times, and ordered business rules."""
