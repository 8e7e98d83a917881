"""Batch jobs: each reads its inputs, applies operators and commits outputs to a location."""
