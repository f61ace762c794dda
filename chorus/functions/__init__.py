"""Column expressions: exact rounding, dates, cell cleaning, text labelling."""
