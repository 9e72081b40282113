"""Column expressions, the few scalar formulas that feed them, and array helpers for tasks."""
