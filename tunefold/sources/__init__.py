"""Readers and writers for input tables, dictionaries, models, reports and versioned outputs."""
