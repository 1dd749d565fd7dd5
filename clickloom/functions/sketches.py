"""Mergeable, bounded-size sketches for approximate distinct visitor counts."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, hll_sketch_estimate

from clickloom.functions.keys import surrogate_key
from clickloom.schemas import VISITOR

# 2**13 buckets give a standard error of about 1.1%. Small sets are stored sparsely and counted almost exactly.
HLL_LG_CONFIG_K = 13


def visitor_hash() -> Column:
    """Hash the visitor id to an integer below 2**63. Sketches skip empty strings, but '' is a valid visitor id."""
    return surrogate_key(col(VISITOR))


def visitor_sketch() -> Column:
    """Aggregate: build a HyperLogLog sketch of the visitors for use in unions."""
    return hll_sketch_agg(visitor_hash(), HLL_LG_CONFIG_K)


def estimate_visitors() -> Column:
    """Aggregate: estimate the number of distinct visitors."""
    return hll_sketch_estimate(visitor_sketch())
