"""Structured Streaming jobs on the live feed. Each resumes from its output directory on restart."""
