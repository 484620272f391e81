"""Column expressions built from column names or SQL snippets. Results are independent of the session time zone."""
