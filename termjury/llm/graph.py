"""Groups of linked values: links inside key buckets, then connected components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termjury.llm.runs import whole_runs
from termjury.llm.stored import stored


def spanning_links(values: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> list[tuple]:
    """Links that connect whatever ``near`` connects, at most one per value.

    Walks outward from a value to all its unvisited neighbours, so a dense
    group of n values yields n - 1 links and not all its pairs.
    """
    links, left = [], values
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            value = front.pop()
            hit = near(value, left)
            if hit.any():
                found = left[hit]
                links.extend((value, other) for other in found)
                front.extend(found)
                left = left[~hit]
    return links


def links_in_buckets(entries: DataFrame, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Link values that share a ``key`` and are ``near`` each other.

    ``entries`` has the long columns key and value; returns distinct (a, b)
    with a > b.  Buckets are read as runs of a sorted stream: a task holds one
    bucket's distinct values, 8 bytes each, never its rows or pairs.
    """

    def link(bucket: pd.DataFrame) -> pd.DataFrame:
        key, value = bucket["key"].to_numpy(), bucket["value"].to_numpy()
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[starts, len(key)])
        two = starts[sizes == 2]
        close = near(value[two], value[two + 1])
        a, b = [value[two][close]], [value[two + 1][close]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            if found := spanning_links(value[start : start + size], near):
                pairs = np.array(found, np.int64)
                a.append(pairs[:, 0])
                b.append(pairs[:, 1])
        a, b = np.concatenate(a), np.concatenate(b)
        return pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)}).drop_duplicates()

    return (
        entries.repartition("key")
        .sortWithinPartitions("key", "value")
        .mapInPandas(lambda batches: map(link, whole_runs(batches, lambda b: b["key"].to_numpy())), "a long, b long")
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """The smallest value that each linked value reaches: columns value, root.

    ``links`` has the long columns a and b with a > b.  Alternates two star
    operations, which point every value at its smallest neighbour, until
    nothing changes; the number of rounds grows with the logarithm of the
    longest chain.  Every round is one stored table.
    """
    links, before = stored(links.select("a", "b"), "links"), None
    while True:
        after = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == before or not after[0]:
            return links.select(F.col("a").alias("value"), F.col("b").alias("root"))
        before = after
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(links.union(lowest.select("a", "low")).distinct(), "links")
