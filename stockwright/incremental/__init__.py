"""Idempotent, resumable jobs that update a stored table one batch at a time."""
