"""Structured Streaming jobs. Each checkpoints its progress to a directory and resumes from it."""
