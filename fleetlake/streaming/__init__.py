"""Structured Streaming queries over the message stream and the reading stream."""
