"""Generic, skew-resistant DataFrame operators with no business logic."""
