"""Column expressions: month arithmetic, the arrival curve, status predicates and text handling."""
