"""Column expressions shared by the warehouse jobs."""

from ledgerline.functions.columns import as_double, first_chars, safe_ratio

__all__ = ["as_double", "first_chars", "safe_ratio"]
