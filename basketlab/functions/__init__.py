"""Column expressions: line parsing, validation and array helpers."""
