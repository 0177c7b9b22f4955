"""Training, scoring and evaluation of tier models."""
