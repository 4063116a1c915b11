"""Reports for dashboards and detail pages that require custom logic."""
