"""Deterministic models trained on order data."""
