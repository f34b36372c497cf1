"""Mergeable sketches for approximate distinct counts."""

# 2**14 registers: a standard error of about 0.8%, in at most 16 KB per sketch.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(*columns: str) -> str:
    """Return a SQL aggregate that builds a HyperLogLog sketch over `columns` combined. Null counts as a value."""
    # xxhash64 skips nulls, so (null, 'A') and ('A', null) would collide without the IS NULL flags.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    return f"hll_sketch_agg(xxhash64({hash_args}), {_HLL_LG_CONFIG_K})"
