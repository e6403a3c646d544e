"""Batch jobs that write to the warehouse. Each job commits its tables atomically."""
