"""Column expressions shared by the operators: roles, keyed draws, metrics."""
