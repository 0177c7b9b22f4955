"""Helpers that tasks use on one Arrow batch at a time."""
