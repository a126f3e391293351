"""Batch jobs that read logs and write the archive and the message table."""
