"""Batch jobs: each reads its input, writes its outputs and returns a report."""
