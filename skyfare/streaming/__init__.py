"""Structured Streaming jobs: trip files loaded as they land, running hourly counts, and weather.

Each stream keeps its progress in a checkpoint folder, so a restarted query
resumes after the last committed batch and never reads a file twice.
"""
