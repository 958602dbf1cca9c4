"""Skew-tolerant DataFrame operators parameterized by column name."""
