"""Readers and writers for feed pages, CSV extracts and stored tables."""
