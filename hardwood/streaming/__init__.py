"""Structured Streaming jobs for the live feed and landing zone documents."""
