"""Governed metrics, each defined once and queryable over any reporting window and by any dimension."""
