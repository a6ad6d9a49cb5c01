"""Column-level helpers: parsing, recoding, masking and name cleaning."""
