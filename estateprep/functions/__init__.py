"""Column expressions for parsing raw listing text."""
