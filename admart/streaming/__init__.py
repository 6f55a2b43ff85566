"""Structured Streaming jobs: continuous landing and continuously maintained silver and totals."""
