"""Reusable DataFrame transformations: message parsing, profiles, ordinals, sessions."""
