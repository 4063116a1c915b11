"""Scheduled pipelines that orchestrate multiple steps."""
