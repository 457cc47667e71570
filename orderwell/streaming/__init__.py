"""Structured Streaming jobs: loading landed files into the raw tables exactly once."""
