"""Structured Streaming jobs with exact results on duplicate, late or out-of-order input."""
