"""Structured Streaming jobs: loads that run as pages land, resume from checkpoints and write
each micro-batch exactly once."""
