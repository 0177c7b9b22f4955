"""Text quality classification using gradient-boosted trees on document-level statistics."""
