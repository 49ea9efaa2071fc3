"""Removing passages that an earlier document already has.

A string of ``length`` bytes repeats if an equal one starts in an earlier
document; every byte that such a string covers goes from the later copy.

Sorting all suffixes would move every text ``length`` times.  So positions are
first gathered under anchors: each string of ``length`` bytes is filed under
the lowest hash among its 12-byte substrings, which equal strings share, and
neighbouring positions mostly share too.  An anchor's whole stretch that an
earlier document has goes as one.  Only stretches that partly agree with
another one are sorted suffix by suffix; where too many lie under one anchor for
one task, their strings are spread by hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termjury.llm.runs import whole_runs
from termjury.llm.stored import stored

LENGTH = 50
CORE = 12  # bytes that an anchor hashes
SIDE = (LENGTH - CORE) // 2  # of any string, this much lies left or right of its core
CROWDED = 20_000  # partly repeated stretches of one core that a task may sort
TEXTS_AT_ONCE = 2000
SALTS = 16
POSITION_BITS = 24
SLICE_BYTES = (1 << POSITION_BITS) - LENGTH
ODD = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on, put together from powers of two."""
    power, hashed, done = 1, data.astype(np.uint64) * ODD + np.uint64(1), None
    covered = 0
    while True:
        if size & power:
            count = len(data) - covered - power + 1
            tail = hashed[covered : covered + count]
            done = tail if done is None else (done[:count] ^ (done[:count] >> np.uint64(31))) * ODD + tail
            covered += power
        if covered == size:
            return (done ^ (done >> np.uint64(32))) * ODD
        hashed = (hashed[:-power] ^ (hashed[:-power] >> np.uint64(29))) * ODD + hashed[power:]
        power *= 2


def lowest_positions(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the lowest value in each window; of equal ones the first.

    Positions ride in the low bits, so there must be fewer than 2**POSITION_BITS.
    """
    mask = np.uint64((1 << POSITION_BITS) - 1)
    lowest, reach = (values & ~mask) | np.arange(len(values), dtype=np.uint64), 1
    while reach < width:
        step = min(reach, width - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    return (lowest & mask).astype(np.int64)


def anchors(text: bytes) -> np.ndarray:
    """One column per anchor of a text; the rows are core, stretch and place.

    ``core`` holds 40 bits of the anchor's hash and 12 each of the bytes left and
    right of it, 0 where no string filed there reaches that far.  ``stretch``
    hashes all its strings together, from the first byte to the last.  ``place``
    is where the first string starts, times 64, plus how many more follow.
    """
    found = [np.zeros((3, 0), np.int64)]
    digest = xxhash.xxh3_64_intdigest
    for start in range(0, len(text) - LENGTH + 1, SLICE_BYTES):
        part = text[start : start + SLICE_BYTES + LENGTH - 1]
        cores = gram_hashes(np.frombuffer(part, np.uint8), CORE)
        at = lowest_positions(cores, LENGTH - CORE + 1)
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        last = np.r_[first[1:], len(at)] - 1
        core = at[first]
        side = lambda where: np.array([digest(part[a : a + SIDE]) >> 52 | 1 for a in where.tolist()], np.uint64)
        left = np.where(first <= core - SIDE, side(np.maximum(core - SIDE, 0)), np.uint64(0))
        right = np.where(last + LENGTH >= core + CORE + SIDE, side(core + CORE), np.uint64(0))
        packed = (cores[core] >> np.uint64(24) << np.uint64(24)) | (left << np.uint64(12)) | right
        stretch = [digest(part[a:b]) for a, b in zip(first.tolist(), (last + LENGTH).tolist())]
        place = (first + start) * 64 + last - first
        found.append(np.stack([packed.view(np.int64), np.array(stretch, np.uint64).view(np.int64), place]))
    return np.hstack(found)


def repeats_nearby(stretch: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which anchors have an equal stretch with a smaller id among those given."""
    order = np.lexsort((ids, stretch))
    head = np.r_[True, stretch[order][1:] != stretch[order][:-1]][: len(order)]
    found = np.zeros(len(ids), bool)
    found[order] = ids[order] > ids[order][head][np.cumsum(head) - 1]
    return found


def repeated(group: pd.DataFrame) -> pd.DataFrame:
    """Which anchors, sorted by core, stretch and id, repeat an earlier document's in full or perhaps in part.

    Those with a negative place are known to repeat in full.
    """
    known = group["place"].to_numpy() < 0
    sure = group.loc[known, ["id", "row", "core", "place"]]
    sure = sure.assign(place=~sure["place"], partial=False)
    group = group[~known]
    if not len(group):
        return sure
    core, stretch, ids = (group[c].to_numpy() for c in ("core", "stretch", "id"))
    head = np.r_[True, (core[1:] != core[:-1]) | (stretch[1:] != stretch[:-1])]
    of = np.cumsum(head) - 1
    heads = np.flatnonzero(head)
    full = ids > ids[heads][of]
    partial = np.zeros(len(heads), bool)
    for shift, side in ((12, core[heads] >> 12), (0, (core[heads] >> 24 << 12) | (core[heads] & 4095))):
        _, inverse, counts = np.unique(side, return_inverse=True, return_counts=True)
        partial |= (counts[inverse] > 1) & (core[heads] >> shift & 4095 > 0)
    partial = partial[of] & ~full
    kept = full | partial
    return pd.concat([sure, group.loc[kept, ["id", "row", "core", "place"]].assign(partial=partial[kept])])


def earlier_factors(group: pd.DataFrame) -> pd.DataFrame:
    """Strings of LENGTH bytes that also start in an earlier document, as spans.

    Sorts the suffixes of all stretches by their first LENGTH bytes, equal ones
    by document.  In that order the previous suffix of an earlier document is
    the one with the longest earlier factor, as the next equal one is never
    earlier; so a suffix repeats if the first of its equals has a smaller id.
    """
    texts = group["text"].tolist()
    counts = np.fromiter(map(len, texts), np.int64, len(texts)) - LENGTH + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    at = offset + np.repeat(np.cumsum(counts + LENGTH - 1) - counts - LENGTH + 1, counts)
    eights = np.lib.stride_tricks.sliding_window_view(data, 8)
    words = [eights[at + min(8 * k, LENGTH - 8)].copy().view(">u8")[:, 0].astype(np.uint64) for k in range(-(-LENGTH // 8))]
    ids = group["id"].to_numpy()[owner]
    order = np.lexsort((ids, *reversed(words)))
    new = np.r_[True, np.logical_or.reduce([w[order][1:] != w[order][:-1] for w in words])]
    earliest = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    hit = np.sort(order[ids[order] > earliest])  # back in text order, where neighbours join into spans
    starts = np.r_[True, (hit[1:] != hit[:-1] + 1) | (owner[hit][1:] != owner[hit][:-1])][: len(hit)]
    first = hit[starts]
    last = hit[np.r_[np.flatnonzero(starts)[1:], len(hit)] - 1] if len(hit) else hit
    rows = group.iloc[owner[first]]
    begin = rows["first"].to_numpy() + offset[first]
    return pd.DataFrame(
        {"id": rows["id"].to_numpy(), "row": rows["row"].to_numpy(), "begin": begin, "end": begin + last - first + LENGTH}
    )


def string_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every string of LENGTH bytes in the stretches, as a hash."""
    for batch in batches:
        if not len(batch):
            continue
        sizes = batch["text"].map(len).to_numpy()
        counts = sizes - LENGTH + 1
        owner = np.repeat(np.arange(len(batch)), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        hashes = gram_hashes(np.frombuffer(b"".join(batch["text"]), np.uint8), LENGTH)
        rows = batch[["core", "id", "row"]].iloc[owner]
        yield rows.assign(string=hashes[(np.cumsum(sizes) - sizes)[owner] + offset].view(np.int64), begin=batch["first"].to_numpy()[owner] + offset)


def spread_factors(pieces: DataFrame) -> DataFrame:
    """What earlier_factors finds, without gathering a core's stretches in one task."""
    strings = stored(pieces.mapInPandas(string_rows, "core long, id long, row long, string long, begin long"), "strings")
    earliest = (
        strings.groupBy("core", "string").agg(F.min("id").alias("earliest"), F.max("id").alias("latest"))
        .where("latest > earliest")
        .select("core", "string", "earliest", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    return (
        strings.withColumn("salt", F.pmod("row", F.lit(SALTS)).cast("int"))
        .join(earliest, ["core", "string", "salt"])
        .where("id > earliest")
        .select("id", "row", "begin", (F.col("begin") + LENGTH).alias("end"))
    )


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans (id, row, begin, end) in bytes that repeat an earlier document; texts has id, row and text."""

    def anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at : at + TEXTS_AT_ONCE]
                found = [anchors(t.encode("utf-8", "replace")) for t in part["text"]]
                sizes = [f.shape[1] for f in found]
                core, stretch, place = np.hstack(found)
                ids, rows = (np.repeat(part[c].to_numpy(), sizes) for c in ("id", "row"))
                # A common passage would fill the task of its core.  What repeats here already need not go there.
                known = repeats_nearby(stretch, ids)
                core, place = np.where(known, rows, core), np.where(known, ~place, place)
                yield pd.DataFrame({"core": core, "stretch": stretch, "id": ids, "row": rows, "place": place})

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, row, text, cores, places in batch[["id", "row", "text", "cores", "places"]].itertuples(index=False):
                data = text.encode("utf-8", "replace")
                for core, place in zip(cores.tolist(), places.tolist()):
                    first, more = divmod(place, 64)
                    rows.append((core, i, row, first, data[first : first + more + LENGTH]))
            yield pd.DataFrame(rows, columns=["core", "id", "row", "first", "text"])

    under_core = F.expr("core >> 24")
    found = stored(
        texts.mapInPandas(anchor_rows, "core long, stretch long, id long, row long, place long")
        .repartition(under_core)
        .sortWithinPartitions("core", "stretch", "id")
        .mapInPandas(
            lambda batches: map(repeated, whole_runs(batches, lambda b: b["core"].to_numpy() >> 24)),
            "id long, row long, core long, place long, partial boolean",
        ),
        "repeats",
    )
    first = F.floor(F.col("place") / 64)
    full = found.where("not partial").select(
        "id", "row", first.alias("begin"), (first + F.col("place") % 64 + LENGTH).alias("end")
    )
    partial = found.where("partial").select("id", "row", "place", under_core.alias("core"))
    crowded = stored(partial.groupBy("core").count().where(F.col("count") > CROWDED).select("core"), "cores")

    def pieces(anchored: DataFrame) -> DataFrame:
        at = (
            anchored.groupBy("id", "row").agg(F.collect_list(F.struct("core", "place")).alias("at"))
            .select("id", "row", F.col("at.core").alias("cores"), F.col("at.place").alias("places"))
        )
        return texts.join(at, ["id", "row"]).mapInPandas(stretches, "core long, id long, row long, first long, text binary")

    if not crowded.isEmpty():
        full = full.union(spread_factors(pieces(partial.join(crowded, "core", "left_semi"))))
        partial = partial.join(crowded, "core", "left_anti")
    return full.union(
        pieces(partial)
        .repartition("core")
        .sortWithinPartitions("core")
        .mapInPandas(
            lambda batches: map(earlier_factors, whole_runs(batches, lambda b: b["core"].to_numpy())),
            "id long, row long, begin long, end long",
        )
    )


def cut(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """Each text's bytes outside its spans; overlapping and touching spans count as one."""
    rows = []
    for text, begin, end in zip(texts, begins, ends):
        data = text.encode("utf-8", "replace")
        if begin is None or not len(begin):
            rows.append((data, len(data), 0, 0))
            continue
        edges = np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
        covered = np.cumsum(edges)[: len(data)] > 0
        spans = int(covered[0]) + int(np.count_nonzero(covered[1:] & ~covered[:-1]))
        kept = np.frombuffer(data, np.uint8)[~covered].tobytes()
        rows.append((kept, len(data), len(data) - len(kept), spans))
    return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (doc, kept, n_bytes, n_removed, n_spans) per input row; doc holds its columns.

    ``kept`` are the text's UTF-8 bytes that no string of LENGTH bytes covers
    which also starts in a document with a smaller id.  Strings are judged on the
    input, not on what is left.  A NULL text is empty; a NULL id counts as larger
    than all others; rows with equal ids never match each other.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    own_id = F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(2**63 - 1))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.select(own_id.alias("id"), F.xxhash64(own_id, text).alias("row"), text.alias("text"), row.alias("doc"))
    # Deterministic functions are computed again for each filter on their columns, by further Python workers.
    cut_text = F.pandas_udf(cut, "kept binary, n_bytes long, n_removed long, n_spans long").asNondeterministic()
    spans = (
        repeated_spans(keyed.select("id", "row", "text"))
        .groupBy("id", "row")
        .agg(F.collect_list(F.struct("begin", "end")).alias("at"))
    )
    return (
        keyed.join(spans, ["id", "row"], "left")
        .select("doc", cut_text("text", "at.begin", "at.end").alias("cut"))
        .select("doc", "cut.*")
    )
