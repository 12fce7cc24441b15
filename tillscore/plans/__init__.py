"""Batch jobs that read their inputs, write tables to an output location and report the results."""
