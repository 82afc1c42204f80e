"""Readers and writers for input tables, CSV deliveries, stage outputs and shared scratch space."""
