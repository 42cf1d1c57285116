"""Readers for evaluation records, benchmark cards and the registry."""
