"""Batch jobs that load downloads from the landing zone into the lake."""
