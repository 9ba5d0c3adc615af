"""Column expressions: JSON fields, feed frames, time windows and text."""
