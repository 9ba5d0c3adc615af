"""Spark jobs that ingest, count, index and audit a stream of JSON change events."""

from changestats.session import build_session, configure

__all__ = ["build_session", "configure"]
