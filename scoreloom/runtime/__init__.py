"""Utilities for Spark sessions, shared storage and concurrent actions."""
