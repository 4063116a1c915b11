"""Text preprocessing for LLM training: filtering, deduplication, pseudonymisation, encoding and archiving."""
