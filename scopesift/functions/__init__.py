"""Column expressions and per-row helpers that run on executors."""
