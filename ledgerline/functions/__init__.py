"""Column expressions shared by the operators: parsing, rounding, calendars, labels."""
