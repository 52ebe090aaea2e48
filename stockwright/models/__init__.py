"""Lightweight, deterministic models trained with aggregations."""
