"""Batch jobs that compose the operators and write their results to an output folder."""
