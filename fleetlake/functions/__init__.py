"""Column expressions used across jobs: text to time and number, JSON, and formatting."""
