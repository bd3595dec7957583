"""Batch jobs. Each takes input and output locations and writes its results to tables."""
