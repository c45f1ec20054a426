"""Structured Streaming jobs. Each can process a backlog and stop, or run on a live stream."""
