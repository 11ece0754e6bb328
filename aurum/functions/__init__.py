"""Column-level functions: labels, rounding, elapsed time and cleaning rules."""
