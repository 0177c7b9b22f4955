"""Replacing personally identifiable information (PII) with surrogates, using only built-in Spark functions."""
