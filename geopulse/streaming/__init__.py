"""Structured Streaming jobs: the three stages, the fused count and the archive."""
