"""Pipelines that compose the operators, from raw inputs to a published snapshot."""
