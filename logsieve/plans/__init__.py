"""Skew-resistant query plan building blocks and durable scratch storage."""
