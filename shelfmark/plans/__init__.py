"""Query plan helpers shared by the operators to keep tasks balanced on large or skewed data."""
