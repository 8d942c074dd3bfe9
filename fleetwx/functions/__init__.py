"""Column expressions: JSON field access, exact decimal metrics, labels and text rules."""
