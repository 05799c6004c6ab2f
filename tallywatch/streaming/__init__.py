"""Structured Streaming jobs. Each matches its batch equivalent regardless of micro-batch boundaries or restarts."""
