"""Vector codes against a plain reading of the same rules."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termjury.llm.vectorcodes import NearestEntry, compress_vectors, decoded


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """(id, code, error) of each usable row and all codebooks, without Spark or masks."""
    usable = sorted((i, v) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v))
    whole = np.floor(np.array([v for _, v in usable]) * 4096).astype(np.int64).reshape(len(usable), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()

    def assign(part):
        far = np.square(whole[:, part, None] - books[part][None]).sum(2)
        return far.argmin(1), far.min(1)

    for _ in range(rounds):
        for part in range(parts):
            nearest, _ = assign(part)
            for entry in set(nearest):
                books[part, entry] = whole[nearest == entry, part].sum(0) // (nearest == entry).sum()
    found = [assign(part) for part in range(parts)]
    codes = [(i, bytes(int(f[0][n]) for f in found), sum(int(f[1][n]) for f in found)) for n, (i, _) in enumerate(usable)]
    return codes, books


def test_equals_plain_reading(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(0, 0.2, 16).tolist()) for i in range(400)]
    rows += [(500 + i, rows[3][1]) for i in range(150)]
    odd = [(900, None), (901, [None] * 16), (902, [float("nan")] + [0.0] * 15), (903, [float("inf")] * 16), (904, [])]
    table = spark.createDataFrame(rows + odd, "id long, v array<float>").withColumn("code", F.lit(1)).drop("code")
    rows = [(r.id, r.v) for r in table.collect()]
    codes, books = compress_vectors(table.repartition(5), "v", "id")
    expected, plain_books = plain_codes(rows)
    assert sorted((r.id, bytes(r.code), r.error) for r in codes.collect()) == expected
    assert (books.entries == plain_books).all()
    assert books.sha256() == hashlib.sha256(",".join(str(x) for x in plain_books.ravel()).encode()).hexdigest()
    near = codes.select("error", decoded(F.col("code"), books).alias("v"), "id").where("id = 7").first()
    assert np.square(np.floor(np.array(dict(rows)[7]) * 4096) - np.array(near.v) * 4096).sum() == near.error


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 64), st.integers(1, 6), st.integers(0, 1000))
def test_masks_find_the_nearest_entry(entries, width, seed):
    rng = np.random.default_rng(seed)
    entries, points = rng.integers(-4, 5, (entries, width)), rng.integers(-6, 7, (50, width))
    far = np.square(points[:, None] - entries[None]).sum(2)
    index, distance = NearestEntry(entries).find(points)
    assert (index == far.argmin(1)).all() and (distance == far.min(1)).all()


def test_few_and_no_rows(spark):
    one = spark.createDataFrame([(1, [0.5, -0.5], None)], "id long, v array<double>, label int")
    codes, _ = compress_vectors(one, "v", "id", parts=2)
    assert [(r.id, r.label, bytes(r.code), r.error) for r in codes.collect()] == [(1, None, b"\0\0", 0)]
    codes, books = compress_vectors(one.limit(0), "v", "id")
    assert books is None and codes.columns == ["id", "label", "code", "error"] and codes.count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(one, "v", "id", parts=3)
