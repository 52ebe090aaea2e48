"""Demand analysis of reservations and requests over time, used to derive planning parameters."""
