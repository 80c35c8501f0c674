"""Exact (non-approximate) reports on a citation graph and its paper catalog."""
