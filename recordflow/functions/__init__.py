"""Column expressions: registry dates, strict event ids, name normalisation,
UTC time keys and labelled field rendering."""
