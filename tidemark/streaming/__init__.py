"""Structured Streaming jobs over landing folders, merged into versioned tables once per micro-batch."""
