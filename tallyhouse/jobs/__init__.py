"""Batch jobs that write tables. Each job commits all of its tables atomically."""
