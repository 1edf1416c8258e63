"""Reusable DataFrame operators: dimension roll-ups, survival, rank tests and resampling."""
