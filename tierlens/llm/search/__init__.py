"""Exact inner-product search over sharded M-trees."""
