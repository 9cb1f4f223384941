"""Structured Streaming versions of the silver load and the daily sales."""
