"""Readers and writers: bank extracts, daily files, published tables and text exports."""
