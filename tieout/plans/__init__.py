"""Batch jobs that read their input, run operators and publish the result."""
