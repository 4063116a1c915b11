"""Labels driven by rule tables, so that business users can update them without code changes."""
