"""Structured Streaming jobs over the order feed's landing files."""
