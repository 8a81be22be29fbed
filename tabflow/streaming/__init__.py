"""Structured Streaming jobs: continuous manifest loading and continuous scoring."""
