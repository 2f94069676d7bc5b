"""Shared DataFrame operators, all of which tolerate key skew."""
