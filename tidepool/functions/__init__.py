"""Column-level building blocks: parsing, tokenizing, hashing and time."""
