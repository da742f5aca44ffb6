"""Domain-independent DataFrame transformations.

Each stays distributed under data skew, when a single key holds a large share of the rows.
"""
