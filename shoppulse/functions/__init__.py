"""Column-level helpers: strict JSON decoding and encoding, UTC time buckets, safe ratios."""
