"""Detect and collapse repetition loops in generated and scraped text."""
