"""Column expressions shared by the operators: keys, seed labels, dates and losses."""
