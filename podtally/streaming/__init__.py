"""Structured Streaming forms of preparing logs and counting downloads."""
