"""Destination tables and the writers that apply batches to them."""
