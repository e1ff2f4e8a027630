"""Structured Streaming jobs. Each resumes from its output directory; see ``runs``."""
