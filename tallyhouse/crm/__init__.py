"""CRM batch jobs over the full customer base: identities, campaigns, tags, worklists and staff reports."""
