"""Query plan helpers for joins, ordered scans and iterative algorithms on large, skewed data."""
