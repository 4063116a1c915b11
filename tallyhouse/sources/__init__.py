"""Readers for raw feeds and settings, and table writers."""
