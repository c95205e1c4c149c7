"""Readers and writers: raw feeds, CSV exchange files, the star catalog."""
