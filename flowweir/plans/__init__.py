"""Batch jobs that read from and write to caller-specified paths and tables."""
