"""Streaming jobs over a folder of arriving feed files."""
