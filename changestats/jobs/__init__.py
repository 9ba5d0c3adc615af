"""Batch jobs that write tables, topics and models to caller-supplied locations."""
