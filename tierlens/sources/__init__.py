"""Readers and writers for replays, player tables, models and maintained tables."""
