"""Structured Streaming jobs that keep cohort and bin tables current as rows arrive."""
