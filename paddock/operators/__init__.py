"""Reusable DataFrame building blocks."""
