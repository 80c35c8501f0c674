"""Approximate queries with error bounds, for when the exact computation is too expensive."""
