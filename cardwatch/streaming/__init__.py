"""Structured Streaming versions of the loads and detectors. Late-arriving rows are never dropped."""
