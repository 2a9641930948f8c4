"""Skew-resistant distributed operators that Spark does not provide."""
