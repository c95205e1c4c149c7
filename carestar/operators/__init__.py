"""Reusable DataFrame operators: keys, versions, data checks, sketches, graphs."""
