"""Marts, analyses, checks, loads and models, as DataFrame functions."""
