"""Column expressions: salary midpoints and price parsing, text clean-up, tokens and dates."""
