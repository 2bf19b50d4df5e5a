"""Estimates from sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_estimate(c: Column | str, lg_k: int = 16) -> Column:
    """Aggregate: estimated number of distinct values, from the ``2^lg_k`` smallest hashes of the values.

    The sketch depends on the set of values alone, not on their order or on how the
    input is split, and smaller sets are counted exactly. The standard error is
    ``2^(-lg_k / 2)``. Nulls don't count.
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(c, lg_k)).cast("double")
