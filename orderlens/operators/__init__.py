"""Reusable DataFrame operators: row deduplication with copy counts, ranked
top-k, latest version per key, one-pass table counts, sketches, basket pairs
and atomic table publishing."""
