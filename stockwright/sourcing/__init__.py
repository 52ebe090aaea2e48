"""Supplier clustering and consolidation based on the supplier-material graph."""
