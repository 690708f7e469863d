"""Column expressions for cell parsing, exact money arithmetic, date keys and text normalization."""
