"""Batch jobs that chain operators and publish tables under an output location."""
