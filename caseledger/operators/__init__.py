"""Skew-resistant DataFrame operators that take their columns as arguments."""
