"""MinHash fingerprinting and near-duplicate clustering."""
