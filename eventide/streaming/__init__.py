"""Structured Streaming forms of the jobs: topic folders in, checkpointed outputs out."""
