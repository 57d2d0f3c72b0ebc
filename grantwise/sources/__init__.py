"""Declared table schemas, typed loading and snapshot writing."""
