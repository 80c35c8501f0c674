"""Reusable DataFrame transformations: graph joins, key lookups and skew handling."""
