"""Structured Streaming versions of scoring, code counting and metrics."""
