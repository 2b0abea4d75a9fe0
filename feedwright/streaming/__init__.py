"""Structured Streaming jobs: incremental bronze landing and incremental silver tables."""
