"""Column functions: text normalisation, parsing of cell text, exact rounding."""
