"""Structured Streaming jobs: continuous export cleaning and live monthly revenue."""
