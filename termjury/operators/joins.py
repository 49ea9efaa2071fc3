"""Joins against lookup tables (one row per key, such as one entry per set).

Lookup sides here are aggregates (conditions per set, names per id), so
their size grows with the number of keys, not with the rows of the large
side, but it is still not bounded by a constant.  The join is therefore left
to the planner, which broadcasts a side only when its size is checked to be
small: statically from an upper-bound estimate, and with adaptive execution
from the measured size of the shuffled side.  Beyond that it uses a
shuffled join, where adaptive execution splits the partitions of a key that
holds a large share of the large side's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_lookup(
    big: DataFrame, lookup: DataFrame, on: Sequence[str] | str, how: str = "inner"
) -> DataFrame:
    """Join the large table ``big`` to ``lookup`` on ``on``."""
    return big.join(lookup, on, how)
