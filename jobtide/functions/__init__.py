"""Column expressions for the row-level rules shared by all jobs."""
