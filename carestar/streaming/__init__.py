"""Structured Streaming jobs over claim and adjustment feeds landing as files."""
