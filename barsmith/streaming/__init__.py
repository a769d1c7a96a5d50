"""Structured Streaming jobs: file-stream sources, checkpoints, idempotent batch bodies."""
