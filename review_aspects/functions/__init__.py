"""Column expressions and small executor-side helpers used by the operators."""
