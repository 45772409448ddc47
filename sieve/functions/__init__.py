"""Column-level building blocks: rule predicates and time expressions."""
