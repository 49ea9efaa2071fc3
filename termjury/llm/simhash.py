"""SimHash near-duplicates, found through Golay-code keys.

A text's 64-bit fingerprint takes the majority of its shingles' hashes, bit by
bit.  Two fingerprints link if they differ in at most three bits.  To find
those pairs without comparing all, a fingerprint is cut into three segments of
at most 23 bits.  The binary Golay code covers the 23-bit space with 4096
codewords of radius three, so a segment decodes to a codeword's 12-bit index;
where the codeword is three bits away, the five codewords at four bits are kept
too.  Then two segments that differ in one bit always share an index.

Three differing bits fall on the three segments in one of two ways: some
segment is equal and another differs in one bit at most, or each differs in
one.  Keys of an equal segment with another's index (33 bits or more) catch the
first, keys of three indices (36 bits) the second.  So every link is found, and
keys stay selective over billions of fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termjury.llm.graph import components, links_in_buckets
from termjury.llm.stored import stored

MAX_BITS = 3
SHINGLE_WORDS = 3
HASH_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
GOLAY_POLYNOMIAL = 0b110001110101
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's SimHash as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    span = min(shingle_words, len(words))
    last = len(words) - span + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:last].tolist(), ends[span - 1 :].tolist())),
        np.uint64,
        last,
    )
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int(np.packbits(ones * 2 > last, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return fingerprints(text)


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each single bit, and by remainder the nearest codewords' bit differences.

    A row has one difference where the nearest codeword is at most two bits
    away, else that of three bits and the five of four bits; -1 fills it up.
    """
    remainders = []
    value = 1
    for _ in range(23):
        remainders.append(value)
        value <<= 1
        if value >> 11:
            value ^= GOLAY_POLYNOMIAL
    near = np.full((2048, 6), -1, np.int64)
    filled = np.zeros(2048, np.int64)
    light = np.zeros(2048, bool)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            at, word = 0, 0
            for bit in bits:
                at ^= remainders[bit]
                word |= 1 << bit
            if not light[at]:
                near[at, filled[at]] = word
                filled[at] += 1
                light[at] = weight < 3
    return np.array(remainders), near


def codeword_indices(segment: np.ndarray) -> np.ndarray:
    """Six columns of 12-bit codeword indices for each 23-bit value, -1 where there are fewer."""
    remainders, near = golay_tables()
    at = np.zeros(len(segment), np.int64)
    for bit, remainder in enumerate(remainders):
        at ^= ((segment >> bit) & 1) * remainder
    differences = near[at]
    return np.where(differences < 0, -1, (segment[:, None] ^ differences) >> 11)


def bucket_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and the fingerprints that they belong to."""
    bits = fingerprints.view(np.uint64)
    parts = [((bits >> np.uint64(first)) & np.uint64((1 << length) - 1)).astype(np.int64) for first, length in SEGMENTS]
    indices = [codeword_indices(x) for x in parts]
    keys, valid = [], []
    for table, (equal, other) in enumerate((i, j) for i in range(3) for j in range(3) if i != j):
        keys.append((table << 40) | (parts[equal][:, None] << 12) | indices[other])
        valid.append(indices[other] >= 0)
    a, b, c = indices
    # One side spreads the middle segment over its indices, the other side the outer two.
    for first, middle, last in ((a[:, :1], b, c[:, :1]), (a, b[:, :1], c)):
        grid = (first[:, :, None, None] << 24) | (middle[:, None, :, None] << 12) | last[:, None, None, :]
        fits = (first >= 0)[:, :, None, None] & (middle >= 0)[:, None, :, None] & (last >= 0)[:, None, None, :]
        keys.append((6 << 40) | grid.reshape(len(bits), -1))
        valid.append(fits.reshape(len(bits), -1))
    keys[-1], valid[-1] = keys[-1], valid[-1] & (keys[-1] != keys[-2][:, :1])  # the nearest codewords' key is in both
    keys, valid = np.hstack(keys), np.hstack(valid)
    return keys[valid], np.broadcast_to(fingerprints[:, None], keys.shape)[valid]


def within_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(np.bitwise_xor(a, b).view(np.uint64)) <= MAX_BITS


def fingerprint_groups(fingerprints: DataFrame) -> DataFrame:
    """Column value (64-bit fingerprints) to (value, root): those linked to another one."""

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["value"].to_numpy()
            for at in range(0, len(values), 4096):
                keys, owners = bucket_keys(values[at : at + 4096])
                yield pd.DataFrame({"key": keys, "value": owners})

    distinct = fingerprints.where("value is not null").select("value").distinct()
    return components(links_in_buckets(distinct.mapInPandas(entries, "key long, value long"), within_bits))


def simhash_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """One row per input row: its id, fingerprint (long) and component_id.

    component_id is the smallest id reachable over links of at most three bits.
    NULL and empty texts have the fingerprint 0 and link like any other; a NULL
    id is never a component_id unless all ids of the group are NULL.  Repeated
    rows stay.
    """
    marked = stored(
        docs.select(F.col(id_column).alias("id"), fingerprint_column(F.col(text_column), shingle_words).alias("value")),
        "fingerprints",
    )
    firsts = marked.groupBy("value").agg(F.min("id").alias("first"))
    grouped = (
        firsts.join(fingerprint_groups(firsts), "value", "left")
        .select("value", "first", F.coalesce("root", "value").alias("root"))
    )
    lowest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(lowest, "root").select("value", "component_id")
    return marked.join(named, "value").select(
        F.col("id").alias(id_column), F.col("value").alias("fingerprint"), "component_id"
    )


def drop_simhash_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest id.

    All columns pass unchanged.  Of rows that share that id one stays; a row
    with a NULL id stays only if its group has no other.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    value = fingerprint_column(F.col(text_column), shingle_words)
    marked = stored(docs.select(row.alias("row"), value.alias("value")), "fingerprints")
    groups = fingerprint_groups(marked)
    order = F.struct(F.col(f"row.`{id_column}`").isNull(), F.col(f"row.`{id_column}`"))
    return (
        marked.join(groups, "value", "left")
        .groupBy(F.coalesce("root", "value").alias("group"))
        .agg(F.min_by("row", order).alias("row"))
        .select("row.*")
    )
