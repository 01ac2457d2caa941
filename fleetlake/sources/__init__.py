"""Readers for the landed telemetry tables: messages, device log lines, inbox listing, archive."""
