"""Readers and typed copies of the six clinical tables."""
