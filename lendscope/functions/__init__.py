"""Column expressions: cleansing, rounding, rates and model scoring."""
