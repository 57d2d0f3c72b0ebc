"""Whole jobs over stored tables: reports, audits, command batches, the feed."""
