"""Column helpers and sequence-style id assignment."""
