"""Column expressions: exact percentages, calendar attributes and in-plan guards."""
