"""Column expressions shared by the operators: text, ratios, calendar, paths."""
