"""Fingerprints under which small edits stay small.

A shared random walk reads a text: at every step it writes the current
character and then, by a random bit of that step and character, stays or moves
on.  After an insertion or deletion two such walks soon fall into step again, so
the edit distance of two texts shows as the Hamming distance of what the walks
write.  The fingerprint keeps a sample of the written characters, taken at
steps that texts of similar length share.  Bands of sampled characters find
candidates for near copies, and the whole fingerprints verify them.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 256
STEPS_AT_ONCE = 1 << 18
PHASES = 1024  # steps after which the walk's random bits repeat
CLASSES = 64  # characters share random bits by a hash of their code point
BANDS = 32
BAND_SAMPLES = 5
MIN_LIKENESS = 0.8
HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


@cache
def steps_until_move() -> list[list[int]]:
    """For each character class and phase, how many times the character is written."""
    bits = np.random.default_rng(17).integers(0, 2, (CLASSES, PHASES))
    table = []
    for row in bits:
        after, waits = int(np.argmax(row)) + 1, [0] * PHASES
        for phase in range(PHASES - 1, -1, -1):
            after = 1 if row[phase] else after + 1
            waits[phase] = after
        table.append(waits)
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def ranked_steps(doublings: int) -> np.ndarray:
    """Steps below 2**(doublings + 1) with a low hash, lowest first: enough for any half of them."""
    highest = np.uint64(min(1.0, 8 * SAMPLES / (1 << doublings)) * (2**64 - 2048))
    kept, ranks = [], []
    for begin in range(0, 1 << (doublings + 1), STEPS_AT_ONCE):
        steps = np.arange(begin, min(begin + STEPS_AT_ONCE, 1 << (doublings + 1)))
        hashes = mixed(steps.astype(np.uint64) + np.uint64(1))
        kept.append(steps[hashes <= highest])
        ranks.append(hashes[hashes <= highest])
    return np.concatenate(kept)[np.argsort(np.concatenate(ranks))]


def sampled_steps(chars: int) -> np.ndarray:
    """The steps sampled from the walk over a text of that many characters."""
    steps = ranked_steps(max((2 * chars).bit_length() - 1, 0))
    return steps[steps < 2 * chars][:SAMPLES]


def fingerprint(text: str | None) -> str:
    """The text's length and its sampled characters, in hexadecimal; equal texts have equal ones."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    waits, step, moves = steps_until_move(), 0, []
    hashes = mixed(codes.astype(np.uint64))
    last = PHASES - 1
    for kind in (hashes % np.uint64(CLASSES)).astype(np.uint8).tobytes():
        step += waits[kind][step & last]
        moves.append(step)
    at = np.searchsorted(np.array(moves, np.int64), sampled_steps(len(codes)), "right")
    symbols = np.r_[hashes >> np.uint64(60), np.uint64(0)][at].astype(np.int64)
    return f"{len(codes):x}:{HEX[symbols].tobytes().decode()}"


def unpacked(print_: str) -> tuple[np.ndarray, np.ndarray]:
    chars, symbols = print_.split(":")
    return sampled_steps(int(chars, 16)), np.frombuffer(symbols.encode(), np.uint8)


def likeness(a: str, b: str) -> float:
    """Share of sampled characters that agree, from 0 to 1; steps that only one text has count as different."""
    if a == b:
        return 1.0
    (steps_a, symbols_a), (steps_b, symbols_b) = unpacked(a), unpacked(b)
    if len(steps_a) == len(steps_b) and (steps_a == steps_b).all():
        return float((symbols_a == symbols_b).mean())
    _, in_a, in_b = np.intersect1d(steps_a, steps_b, return_indices=True)
    return float((symbols_a[in_a] == symbols_b[in_b]).sum() / max(len(steps_a), len(steps_b)))


def bands(print_: str) -> list[int]:
    """Keys of small groups of sampled characters; near copies share some."""
    steps, symbols = unpacked(print_)
    group = mixed(steps.astype(np.uint64) * np.uint64(3)) % np.uint64(BANDS)
    keys = []
    for band in range(BANDS):
        own = np.flatnonzero(group == band)[:BAND_SAMPLES]
        if len(own):
            keys.append(hash((band, *steps[own].tolist(), *symbols[own].tolist())))
    return keys or [0]


def edit_fingerprint(text: Column) -> Column:
    """Fingerprint of the whole text; NULL counts as empty."""

    def prints(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint, na_action=None)

    return F.pandas_udf(prints, "string")(text)


def edit_likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints; NULL if one is NULL."""

    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(left, right)], dtype="float64")

    return F.pandas_udf(compare, "double")(a, b)


def all_bands(prints: pd.Series) -> pd.Series:
    return prints.map(bands)


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents that nearly copy an earlier one: id, earlier id, and likeness.

    Equal fingerprints are compared once, through their smallest id.  In every
    band each fingerprint is held against the band's earliest, so the work grows
    with the documents and not with the pairs of a group of copies.  NULL texts
    count as empty; rows with a NULL id are left out.
    """
    prints = (
        docs.where(F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("id"), edit_fingerprint(F.col(text_column)).alias("print"))
    )
    firsts = prints.groupBy("print").agg(F.min("id").alias("first"))
    keys = F.pandas_udf(all_bands, "array<long>")
    banded = firsts.select("print", "first", F.explode(keys("print")).alias("band"))
    earliest = banded.groupBy("band").agg(F.min(F.struct("first", "print")).alias("earlier"))
    near = (
        banded.join(earliest, "band")
        .where("first > earlier.first")
        .select("first", "print", "earlier").distinct()
        .withColumn("likeness", edit_likeness(F.col("print"), F.col("earlier.print")))
        .where(F.col("likeness") >= MIN_LIKENESS)
        .select(F.col("first").alias("id"), F.col("earlier.first").alias("earlier_id"), "likeness")
    )
    copies = prints.join(firsts, "print").where("id > first").select("id", F.col("first").alias("earlier_id"), F.lit(1.0).alias("likeness"))
    return near.union(copies)
