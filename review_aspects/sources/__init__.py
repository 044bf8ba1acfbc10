"""Readers and writers for review feeds, dictionaries, reports and stored tables."""
