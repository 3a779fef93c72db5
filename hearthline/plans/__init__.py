"""Batch jobs that read input, apply a chain of operators, and write output with a report."""
