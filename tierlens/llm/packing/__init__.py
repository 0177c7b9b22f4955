"""Packing tokenized documents into fixed-capacity sequences."""
