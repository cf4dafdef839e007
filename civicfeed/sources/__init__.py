"""Readers for landed captures and stored tables."""
