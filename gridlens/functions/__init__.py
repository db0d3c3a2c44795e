"""Column expressions built from catalog entries and request parameters."""
