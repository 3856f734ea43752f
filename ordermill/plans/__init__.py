"""Idempotent batch jobs that compose operators and write persistent output."""
