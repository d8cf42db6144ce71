"""Column expressions: calendar parts, hour statistics and field parsing."""
