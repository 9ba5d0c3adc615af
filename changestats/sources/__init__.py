"""Data sources and sinks: tables, topics, logs, archives and bulk files."""
