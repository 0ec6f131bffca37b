"""Column-level building blocks: schemas, parsing, hashing and validity rules."""
