"""Structured Streaming jobs that process ticket files as they arrive in a directory.

Each ``start_`` function takes a stream from :func:`starwright.streaming.runtime.read_ticket_stream` and
an output location, and returns the running query. Restarting with the same location resumes the query.
"""
