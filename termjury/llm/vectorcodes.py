"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

Components are integers, so distances and means are exact and every run gives the
same codes.  The nearest entry is found with bit masks: for each dimension the
entries' sorted coordinates carry masks of all entries up to there, so the
entries within a radius are the difference of two masks, and those within it in every
dimension are the AND over dimensions.  A first guess gives the radius, and only
entries left in the mask are measured.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termjury.llm.stored import stored

MOST_ENTRIES = 64  # bits of a mask
LARGEST = 1 << 26  # components up to here keep distances within 64 bits


def finite(vector: Column) -> Column:
    """Whether a vector has components, and all are finite numbers."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


class NearestEntry:
    """Finds the nearest of up to 64 integer points, the first of equally near ones."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(entries.T, self.order, 1)
        bits = np.left_shift(np.uint64(1), self.order.astype(np.uint64))
        self.masks = np.c_[np.zeros(len(bits), np.uint64), np.bitwise_or.accumulate(bits, 1)]
        self.widest = int(np.argmax(np.ptp(entries, 0)))

    def distances(self, points: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        return np.square(points - self.entries[entry]).sum(1)

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each point's nearest entry, and the squared distance to it."""
        place = np.searchsorted(self.sorted[self.widest], points[:, self.widest])
        guess = self.order[self.widest][np.minimum(place, len(self.entries) - 1)]
        radius = np.ceil(np.sqrt(self.distances(points, guess))).astype(np.int64) + 1
        near = np.full(len(points), ~np.uint64(0))
        for x, coordinates, masks in zip(points.T, self.sorted, self.masks):
            below = masks[np.searchsorted(coordinates, x - radius, "left")]
            near &= masks[np.searchsorted(coordinates, x + radius, "right")] ^ below
        index, best = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        for entry in range(len(self.entries)):
            rows = np.flatnonzero(near & np.uint64(1 << entry))
            distance = self.distances(points[rows], entry)
            nearer = distance < best[rows]
            index[rows[nearer]], best[rows[nearer]] = entry, distance[nearer]
        return index, best


class Codebooks:
    """One codebook for each part of a vector: integers by part, entry and position."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.search = [NearestEntry(part) for part in entries]

    def parts(self, vectors: pa.Array) -> np.ndarray:
        """Integer vectors, cut into parts: by part, vector and position."""
        count, _, width = self.entries.shape
        whole = vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), count, width)
        if len(whole) and not -LARGEST <= whole.min() <= whole.max() <= LARGEST:
            raise ValueError(f"vector components beyond {LARGEST} steps have no exact distances")
        return whole.transpose(1, 0, 2)

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def integer_vectors(rows: DataFrame, vector: str, steps: int = 4096) -> DataFrame:
    """The rows with a usable vector, its components counted in whole ``steps`` of one, rounded down.

    Vectors that are NULL or empty or hold NULL or non-finite components go, and
    so do those of another length than most.
    """
    usable = rows.where(finite(F.col(vector)))
    length = usable.select(F.mode(F.size(vector), True)).first()[0]
    grid = F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long"))
    return usable.where(F.size(vector) == F.lit(length)).withColumn(vector, grid)


def train_codebooks(
    grid: DataFrame, vector: str, order: str, parts: int = 8, entries: int = 16, rounds: int = 6
) -> Codebooks | None:
    """Codebooks fitted to all rows of ``integer_vectors``; None without rows.

    Each starts with the parts of the first rows by ``order`` (equal ones by their
    vector).  Every round assigns all parts to their nearest entries and moves each
    entry to the mean of its parts, rounded down.  A task returns one sum for
    each entry, whatever its rows.
    """
    if not 0 < entries <= MOST_ENTRIES:
        raise ValueError(f"a codebook has 1 to {MOST_ENTRIES} entries")
    first = np.array([r[0] for r in grid.orderBy(order, vector).limit(entries).select(vector).collect()], np.int64)
    if not len(first):
        return None
    if first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} components cannot be cut into {parts} equal parts")
    width = first.shape[1] // parts
    books = Codebooks(first.reshape(len(first), parts, width).transpose(1, 0, 2))
    sums = [f"s{i}" for i in range(width)]
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("part", "entry", "n", *sums)])
    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], books: Codebooks = books) -> Iterator[pa.RecordBatch]:
            count, size, _ = books.entries.shape
            totals = np.zeros((count, size, width + 1), np.int64)
            for batch in batches:
                for part, points in enumerate(books.parts(batch.column(0))):
                    index, _ = books.search[part].find(points)
                    for entry in np.unique(index):
                        chosen = points[index == entry]
                        totals[part, entry] += [len(chosen), *chosen.sum(0)]
            part, entry = np.nonzero(totals[:, :, 0])
            columns = [part, entry, *totals[part, entry].T]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema.names)

        sent = grid.select(vector).mapInArrow(add_up, schema)
        moved = books.entries.copy()
        for part, entry, n, *total in sent.groupBy("part", "entry").agg(*[F.sum(c) for c in ("n", *sums)]).collect():
            moved[part, entry] = [t // n for t in total]
        books = Codebooks(moved)
    return books


def encode(grid: DataFrame, vector: str, books: Codebooks) -> DataFrame:
    """The rows with their ``code`` (one byte for each part) and ``error`` in place of the vector.

    The error is the squared distance, in steps, from the vector to what its
    code stands for.
    """
    kept = [c for c in grid.columns if c != vector]
    schema = T.StructType([*grid.select(*kept).schema, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.find(points) for s, points in zip(books.search, books.parts(batch.column(len(kept))))]
            codes = np.stack([index for index, _ in found], 1).astype(np.uint8)
            error = reduce(np.add, (distance for _, distance in found))
            columns = [*batch.columns[:-1], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return grid.select(*kept, vector).mapInArrow(assign, schema)


def decoded(code: Column, books: Codebooks, steps: int = 4096) -> Column:
    """The vector that a code stands for."""
    whole = [F.array(*[F.lit((e / steps).tolist()) for e in part]) for part in books.entries]
    return F.concat(*[F.get(part, F.ascii(F.substring(code, i + 1, 1).cast("string"))) for i, part in enumerate(whole)])


def compress_vectors(rows: DataFrame, vector: str, order: str, **options) -> tuple[DataFrame, Codebooks | None]:
    """All usable rows with code and error, and the codebooks; see the steps above.

    Repeated rows stay, each with the same code.  A table without usable vectors
    gives no rows.
    """
    grid = stored(integer_vectors(rows, vector), "integer-vectors")
    books = train_codebooks(grid, vector, order, **options)
    if books is None:
        return grid.drop(vector).withColumns({"code": F.lit(b""), "error": F.lit(0).cast("long")}), None
    return encode(grid, vector, books), books
