"""Idempotent batch jobs. Each takes its inputs and an output folder."""
