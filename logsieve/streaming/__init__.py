"""Structured Streaming jobs.

Each takes streaming DataFrames and an output directory, and returns a `StreamJob` that has not been
started. The checkpoint is stored in the same directory, so a restarted job resumes where it stopped.
"""
