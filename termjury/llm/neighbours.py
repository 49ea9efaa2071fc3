"""Nearest neighbours of vectors by inner product, from one small-world graph per shard.

Equal vectors are one point of a graph, so that many copies cannot close it off
from the rest.  An extra component makes all points equally long, by which the
largest inner product is also the smallest distance, as the graphs need.
Every shard's graph is one stored row of flat arrays; queries visit all shards
in blocks, and the best of all shards' answers stay.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termjury.llm.smallworld import build_graph, search_graph
from termjury.llm.stored import stored
from termjury.llm.vectorcodes import finite

SHARD_POINTS = 16_000
BLOCK_QUERIES = 5_000
INDEX = "shard long, slice long, length long, longest double, ids binary, firsts binary, vectors binary, layers array<binary>"


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    return finite(vector) & F.exists(vector, lambda x: x != 0)


def unit_points(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors over the longest length, with one more component that makes each as long."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(1)))
    return np.c_[scaled, rest].astype(np.float32)


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    whole = vectors.combine_chunks()
    return whole.flatten().to_numpy().reshape(len(whole), -1).astype(np.float64)


def spread_tasks(rows: DataFrame, groups: int, *keys: str) -> DataFrame:
    """One task for most groups: several times as many partitions as there are groups."""
    return rows.repartition(4 * groups, *keys)


def build_index(rows: DataFrame, key: str, vector: str, nearest: int = 20, shard_points: int = SHARD_POINTS) -> DataFrame:
    """Graphs over all comparable vectors, one row per shard: the table that ``search_index`` reads.

    Of equal vectors' rows, the ``nearest`` + 1 with the lowest keys are kept: no
    answer can hold more of them.  Distinct vectors are dealt to shards by a hash.
    Vectors of another length than most, and rows without a key, are left out;
    repeated rows count once.
    """
    usable = rows.where(comparable(F.col(vector)) & F.col(key).isNotNull())
    length = usable.select(F.mode(F.size(vector), True)).first()[0]
    usable = usable.where(F.size(vector) == F.lit(length)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")
    )
    copies = Window.partitionBy("vector").orderBy("id")
    first = usable.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= nearest + 1)
    points = stored(first.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")), "points")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    count, longest = points.agg(F.count("*"), F.max(norm)).first()
    shards = max(1, math.ceil(count / shard_points))

    def build(shard: pa.Table) -> pa.Table:
        order = np.argsort([ids[0].as_py() for ids in shard["ids"]])
        order = order[np.random.default_rng(len(order)).permutation(len(order))]
        shard = shard.take(pa.array(order))
        vectors, ids = matrix(shard["vector"]), shard["ids"].combine_chunks()
        layers = build_graph(unit_points(vectors, longest))
        firsts = np.r_[0, np.cumsum(ids.value_lengths().to_numpy())].astype(np.int64)
        made = {
            "shard": shard["shard"][0].as_py(), "slice": 0, "length": vectors.shape[1], "longest": longest,
            "ids": ids.flatten().to_numpy().astype(np.int64).tobytes(), "firsts": firsts.tobytes(),
            "vectors": vectors.tobytes(), "layers": [links.astype(np.int32).tobytes() for links in layers],
        }
        return pa.Table.from_pylist([made])

    dealt = points.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
    return stored(spread_tasks(dealt, shards, "shard").groupBy("shard").applyInArrow(build, INDEX), "graphs")


def search_index(
    index: DataFrame, queries: DataFrame, key: str, vector: str, nearest: int = 20, beam: int = 128
) -> DataFrame:
    """The ``nearest`` rows found for each query, its own key left out.

    Columns: query_id, rank (from 1), id, score.  The score is the inner product of the
    two vectors as given, in double precision; equal scores rank by id.  A query
    that is not comparable, or of another length than the index, has no answer.
    """
    asked = queries.where(comparable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("query_id"), F.col(vector).cast("array<double>").alias("vector")
    )
    asked, shards = stored(asked.distinct(), "queries"), 1 + (index.agg(F.max("shard")).first()[0] or 0)
    slices = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    schema = "query_id long, id long, score double"
    none = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]).empty_table()

    def search(graph: pa.Table, block: pa.Table) -> pa.Table:
        if not len(graph) or not len(block):
            return none
        length = graph["length"][0].as_py()
        block = block.filter(pc.equal(pc.list_value_length(block["vector"]), length))
        if not len(block):
            return none
        vectors = np.frombuffer(graph["vectors"][0].as_py()).reshape(-1, length)
        ids, firsts = (np.frombuffer(graph[c][0].as_py(), np.int64) for c in ("ids", "firsts"))
        points = unit_points(vectors, graph["longest"][0].as_py())
        layers = [np.frombuffer(part.as_py(), np.int32) for part in graph["layers"][0]]
        layers = [links.reshape(-1, len(layers[0]) // len(points)) for links in layers]
        wanted = matrix(block["vector"])
        towards = np.c_[wanted / np.sqrt(np.square(wanted).sum(1))[:, None], np.zeros(len(wanted))].astype(np.float32)
        nodes, _ = search_graph(points, layers, towards, max(beam, nearest + 1))
        query, column = np.nonzero(nodes >= 0)
        node = nodes[query, column]
        score = np.zeros(len(node))
        for i in range(length):  # component by component, so that equal vectors score equal
            score += wanted[query, i] * vectors[node, i]
        copies = firsts[node + 1] - firsts[node]
        within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        found = ids[np.repeat(firsts[node], copies) + within]
        query, score = np.repeat(query, copies), np.repeat(score, copies)
        asked_by = block["query_id"].to_numpy()[query]
        other = found != asked_by
        query, found, score, asked_by = query[other], found[other], score[other], asked_by[other]
        order = np.lexsort((found, -score, query))
        start = np.searchsorted(query[order], query[order])
        best = order[np.arange(len(order)) - start < nearest]
        return pa.table({"query_id": asked_by[best], "id": found[best], "score": score[best]})

    graphs = index.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)).cast("array<long>")))
    blocks = asked.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")).alias("shard"),
        F.pmod(F.xxhash64("query_id"), F.lit(slices)).alias("slice"), "query_id", "vector",
    )
    graphs, blocks = (spread_tasks(t, shards * slices, "shard", "slice").groupBy("shard", "slice") for t in (graphs, blocks))
    merged = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = graphs.cogroup(blocks).applyInArrow(search, schema).withColumn("rank", F.row_number().over(merged))
    return found.where(F.col("rank") <= nearest).select("query_id", "rank", "id", "score")
