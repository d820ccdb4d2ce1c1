"""Shared column expressions and the distributed exact quantile tiles."""
