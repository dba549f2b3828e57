"""Batch jobs that compose operators and commit their results in a safe order."""
