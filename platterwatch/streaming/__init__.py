"""Structured Streaming jobs over incoming files. Each resumes from its own checkpoint directory."""
