"""Loaders that ingest raw messages, API pages and envelopes into lake tables."""
