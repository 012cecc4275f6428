"""Readers for the violation export and the road graph."""
