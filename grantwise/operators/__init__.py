"""Reports, lookups, search, bulk checks, audits and command jobs."""
