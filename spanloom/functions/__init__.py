"""Column expressions for the three encodings: properties, caret lines and article XML."""
