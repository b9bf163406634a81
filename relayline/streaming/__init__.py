"""Structured Streaming jobs over event feeds: archives, counts, change
application and per-batch fan-out. Every job runs on a checkpoint, so a
restart on the same checkpoint resumes without losing or repeating events."""
