"""Batch jobs that take inputs and settings and write their results to an output folder."""
