"""Reusable relational building blocks of the analyses."""
