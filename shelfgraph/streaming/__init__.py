"""Structured Streaming jobs: the graph loader and the monitors that run alongside it."""
