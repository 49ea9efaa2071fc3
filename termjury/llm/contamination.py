"""Benchmark texts inside documents, paraphrases included, by latent semantic retrieval.

Passages become TF-IDF vectors over hashed words.  A randomised decomposition, summed
over all passages on the cluster, finds the directions in which they differ most; there
every passage of every document is compared with every benchmark item by
cosine.  What comes close is checked on the words themselves: the longest
common subsequence must cover most of the item, or a good part of it if the
passage also holds the item's answer word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termjury.llm.wordhashes import Words

FEATURE_BITS = 14
FEATURES = 1 << FEATURE_BITS
DIRECTIONS = 128
SKETCH_COLUMNS = 192  # random sums of features, from which the directions are found
FIT_PASSAGE_WORDS = 32
FIT_PASSAGES_AT_ONCE = 64
STEP_WORDS = 4
WINDOW_WORDS = (8, 16, 32, 64, 128, 256, 512)
STREAM_WORDS = 1 << 13
MIN_COSINE = 0.6
COPY_SHARE = 0.65  # of the item's words, in order
PARAPHRASE_SHARE = 0.5
ANSWER_WORDS = 8
ITEMS_PER_BLOCK = 5000
BLOCKS = 16  # parts in which tasks send their sums
TEXTS_AT_ONCE = 200


def features(hashes: np.ndarray) -> np.ndarray:
    """The feature that each word counts towards."""
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[list[str | None]]:
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            yield list(batch["text"].iloc[at : at + TEXTS_AT_ONCE])


def rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every feature, over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, counts = 0, np.zeros(FEATURES, np.int64)
        for texts in in_parts(batches):
            words = Words(texts)
            held = np.zeros((len(texts), FEATURES), bool)
            held[np.repeat(np.arange(len(texts)), np.diff(words.bounds)), features(words.hashes)] = True
            counts += np.bincount(np.flatnonzero(held) % FEATURES, minlength=FEATURES)
            total += len(texts)
        yield pd.DataFrame({"feature": np.arange(-1, FEATURES), "n": np.r_[total, counts]})

    rows = texts.mapInPandas(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(FEATURES + 1)
    for feature, n in rows:
        counts[feature] = n
    return np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 0.1


def passage_features(texts: list[str | None]) -> np.ndarray:
    """One row for each passage of FIT_PASSAGE_WORDS words, filled up with FEATURES."""
    words = Words(texts)
    counts = np.diff(words.bounds)
    passages = -(-counts // FIT_PASSAGE_WORDS)
    rows = np.full((passages.sum(), FIT_PASSAGE_WORDS), FEATURES)
    begins = (np.cumsum(passages) - passages) * FIT_PASSAGE_WORDS - words.bounds[:-1]
    rows.reshape(-1)[np.arange(len(words.hashes)) + np.repeat(begins, counts)] = features(words.hashes)
    return rows


def summed(texts: DataFrame, weights: np.ndarray, column: np.ndarray, sign: np.ndarray) -> np.ndarray:
    """A'(A S) for the matrix A of all passages' TF-IDF vectors.

    S adds up features at random: each counts in one ``column``, with its ``sign``.
    """
    size = FEATURES * SKETCH_COLUMNS

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.float32)
        weight = np.r_[weights, 0].astype(np.float32)  # the feature after the last one fills up passages
        first, second = np.r_[np.arange(FEATURES) * SKETCH_COLUMNS, 0], np.r_[column, 0]
        signed = weight * np.r_[sign, 0].astype(np.float32)
        for texts in in_parts(batches):
            rows = passage_features(texts)
            for at in range(0, len(rows), FIT_PASSAGES_AT_ONCE):
                found = rows[at : at + FIT_PASSAGES_AT_ONCE]
                own = weight[found]
                own /= np.einsum("ij,ij->i", own, own)[:, None]
                places = first[found][:, :, None] + second[found][:, None, :]
                np.add.at(total, places.ravel(), (own[:, :, None] * signed[found][:, None, :]).ravel())
        for block, part in enumerate(np.split(total, BLOCKS)):
            yield pd.DataFrame({"block": [block], "total": [part.tobytes()]})

    def add_up(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in parts:
            for block, part in zip(batch["block"], batch["total"]):
                totals[block] = totals.get(block, 0) + np.frombuffer(part, np.float32)
        for block, total in totals.items():
            yield pd.DataFrame({"block": [block], "total": [total.tobytes()]})

    kind = "block int, total binary"
    rows = texts.mapInPandas(partial, kind).repartition(BLOCKS, "block").mapInPandas(add_up, kind).collect()
    whole = np.zeros((BLOCKS, size // BLOCKS), np.float32)
    for block, total in rows:
        whole[block] += np.frombuffer(total, np.float32)
    return whole.reshape(FEATURES, SKETCH_COLUMNS)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """A vector per feature whose sums, for two passages, have their latent cosine.

    Document frequencies and directions cover all texts, in one reading each: the
    directions come from the passages' sums over random groups of features (a
    Nystrom approximation).  All directions count alike, so that what every
    passage of a language has in common does not hide what is particular.
    """
    weights = rarity(texts)
    rng = np.random.default_rng(11)
    column, sign = rng.integers(0, SKETCH_COLUMNS, FEATURES), rng.choice([-1.0, 1.0], FEATURES)
    sums = summed(texts, weights, column, sign)
    shift = 1e-5 * float(np.linalg.norm(sums)) + 1e-9  # keeps the root below defined
    sums[np.arange(FEATURES), column] += (shift * sign).astype(np.float32)
    core = np.zeros((SKETCH_COLUMNS, SKETCH_COLUMNS))
    np.add.at(core, column, sums * sign[:, None])
    strength, turn = np.linalg.eigh((core + core.T) / 2)
    root = turn / np.sqrt(np.maximum(strength, strength.max() * 1e-7))
    directions, spread, _ = np.linalg.svd(sums @ root.astype(np.float32), full_matrices=False)
    spread = np.maximum(spread[:DIRECTIONS], spread[0] * 1e-3 + 1e-6)
    return (weights[:, None] * directions[:, :DIRECTIONS] / spread).astype(np.float32)


@dataclass
class Item:
    item_id: int
    words: list[str]
    answer: list[str]

    def __post_init__(self) -> None:
        self.places: dict[str, int] = {}
        for n, word in enumerate(self.words):
            self.places[word] = self.places.get(word, 0) | 1 << n

    def share_in(self, passage: list[str]) -> float:
        """Share of the item's words in the longest common subsequence."""
        everything = (1 << len(self.words)) - 1
        row = everything
        for word in passage:
            if here := self.places.get(word):
                met = row & here
                row = ((row + met) | (row - met)) & everything
        return 1 - row.bit_count() / len(self.words)

    def leaked_in(self, passage: list[str]) -> float:
        """That share if the passage counts as a copy or paraphrase of the item, else 0."""
        share = self.share_in(passage)
        if share >= COPY_SHARE:
            return share
        if share >= PARAPHRASE_SHARE and self.answer:
            size = len(self.answer)
            if any(passage[n : n + size] == self.answer for n in range(len(passage) - size + 1)):
                return share
        return 0.0


class WordNumbers:
    """Numbers of the benchmark's words; every other word has the number after the last one."""

    def __init__(self, words: set[str]) -> None:
        self.hashes = np.unique(Words(["\n".join(words)]).hashes)
        self.held = np.zeros(1 << 20, bool)
        self.held[self.hashes >> np.uint64(44)] = True

    def of(self, hashes: np.ndarray) -> np.ndarray:
        numbers = np.full(len(hashes), len(self.hashes))
        likely = np.flatnonzero(self.held[hashes >> np.uint64(44)])
        at = np.searchsorted(self.hashes, hashes[likely])
        at[at == len(self.hashes)] = 0
        same = self.hashes[at] == hashes[likely]
        numbers[likely[same]] = at[same]
        return numbers


@dataclass
class ItemGroup:
    """Up to 64 items as bit masks: where each of their words stands in each of them."""

    local: np.ndarray  # a word's column in masks; 0 for those in no item of the group
    masks: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, items: list[Item], numbers: WordNumbers) -> ItemGroup:
        words = list(dict.fromkeys(w for item in items for w in item.places))
        local = np.zeros(len(numbers.hashes) + 1, np.int64)
        local[numbers.of(Words(["\n".join(words)]).hashes)] = np.arange(1, len(words) + 1)
        column = {word: n for n, word in enumerate(words, 1)}
        masks = np.zeros((len(items), len(words) + 1), np.uint64)
        for n, item in enumerate(items):
            if len(item.words) <= 64:
                masks[n, [column[w] for w in item.places]] = list(item.places.values())
        return cls(local, masks, np.array([len(i.words) for i in items]))


class Index:
    """Benchmark items by length, with their latent vectors."""

    def __init__(self, items: list[Item], vectors: np.ndarray) -> None:
        self.items = items
        self.vectors = np.vstack([vectors, np.zeros_like(vectors[:1])])
        grouped: dict[int, list[tuple[int, np.ndarray]]] = {}
        for number, item in enumerate(items):
            width = min(WINDOW_WORDS, key=lambda w: abs(np.log(w / len(item.words))))
            vector = vectors[features(Words(["\n".join(item.words)]).hashes)].sum(0)
            grouped.setdefault(width, []).append((number, vector / (np.linalg.norm(vector) + 1e-12)))
        self.by_width = {
            w: (np.array([n for n, _ in g]), np.array([v for _, v in g], np.float32).T) for w, g in grouped.items()
        }
        self.numbers = WordNumbers({word for item in items for word in item.places})
        self.groups = [ItemGroup.of(items[at : at + 64], self.numbers) for at in range(0, len(items), 64)]

    def candidates(self, found: np.ndarray) -> Iterator[np.ndarray]:
        """Windows whose latent cosine with an item is high enough: rows of start, end and item number."""
        reach = max(self.by_width, default=0)
        for begin in range(0, len(found), STREAM_WORDS):
            part = found[begin : begin + STREAM_WORDS + reach]
            starts = min(len(part), STREAM_WORDS)
            size = -(-starts // reach) * reach + reach
            part = np.r_[part, np.full(size - len(part), FEATURES)]  # the vector after the last one is zero
            blocks, block = self.vectors.take(part[::STEP_WORDS], 0, mode="clip"), STEP_WORDS
            for n in range(1, STEP_WORDS):
                blocks += self.vectors.take(part[n::STEP_WORDS], 0, mode="clip")
            for width, (items, vectors) in sorted(self.by_width.items()):
                while block < width // 4:
                    blocks, block = blocks[::2] + blocks[1::2], 2 * block
                count = -(-starts // block)
                windows = blocks[:count] + blocks[1 : count + 1]
                for n in range(2, width // block):
                    windows += blocks[n : count + n]
                least = MIN_COSINE * np.sqrt(np.einsum("ij,ij->i", windows, windows)) + 1e-9
                window, item = np.divmod(np.flatnonzero(windows @ vectors >= least[:, None]), len(items))
                start = begin + window * block
                yield np.c_[start, np.minimum(start + width, len(found)), items[item]]

    def shares(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Share of each item's words in the longest common subsequence with its passage.

        Does what ``Item.share_in`` does for many passages at once, word by word; items
        of more words than a mask has bits get 1, and are left to that.
        """
        found = np.ones(len(items))
        for first, group in zip(range(0, len(self.items), 64), self.groups):
            own = np.flatnonzero((items >= first) & (items < first + 64))
            if not len(own):
                continue
            own = own[np.argsort(starts[own] - ends[own], kind="stable")]  # longest first
            at, lengths, item = starts[own], ends[own] - starts[own], items[own] - first
            row, local = np.full(len(own), ~np.uint64(0)), group.local[words]
            for step in range(lengths.max(initial=0)):
                going = np.searchsorted(-lengths, -step, "left")
                met = row[:going] & group.masks[item[:going], local[at[:going] + step]]
                row[:going] = (row[:going] + met) | (row[:going] - met)
            sizes = group.sizes[item]
            short = sizes <= 64
            inside = ~np.uint64(0) >> (64 - sizes[short]).astype(np.uint64)
            found[own[short]] = 1 - np.bitwise_count(row[short] & inside) / sizes[short]
        return found

    def leaks(self, texts: list[str | None]) -> list[list[tuple[int, float]]]:
        """For each text the items that it leaks, with the share of their words."""
        words = Words(texts)
        bounds, numbers = words.bounds, self.numbers.of(words.hashes)
        best: list[dict[int, float]] = [{} for _ in texts]
        windows = np.concatenate([np.zeros((0, 3), np.int64), *self.candidates(features(words.hashes))])
        start, end, item = windows.T
        first, last = np.searchsorted(bounds, start, "right") - 1, np.searchsorted(bounds, end, "left")
        held = np.repeat(np.arange(len(windows)), last - first)
        text = first[held] + np.arange(len(held)) - np.repeat(np.cumsum(last - first) - (last - first), last - first)
        slack = (np.array([len(i.words) for i in self.items], np.int64) // 2 + 2)[item[held]]
        start, end = np.maximum(start[held] - slack, bounds[text]), np.minimum(end[held] + slack, bounds[text + 1])
        close = np.flatnonzero(self.shares(numbers, start, end, item[held]) >= PARAPHRASE_SHARE)
        for n, begin, stop, i in np.c_[text, start, end, item[held]][close].tolist():
            item_id = self.items[i].item_id
            if best[n].get(item_id, 0) < 1:
                if share := self.items[i].leaked_in(words.between(begin, stop)):
                    best[n][item_id] = max(share, best[n].get(item_id, 0))
        return [sorted(found.items()) for found in best]


def plain_words(text: str | None) -> list[str]:
    words = Words([text])
    return words.between(0, len(words.hashes))


def read_items(benchmark: DataFrame, answer_column: str | None) -> list[Item]:
    """The benchmark's items with words.

    The answer is that column's text or, without one, the item's last words if
    it has twice as many.
    """
    items = []
    for row in benchmark.where("item_id is not null").distinct().collect():
        words = [w for w in plain_words(row.text) if w]
        answer = plain_words(row[answer_column]) if answer_column else words[-ANSWER_WORDS:] * (len(words) >= 2 * ANSWER_WORDS)
        if words:
            items.append(Item(row.item_id, words, answer))
    return sorted(items, key=lambda x: (x.item_id, x.words))


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", answer_column: str | None = None
) -> Column:
    """A column for ``docs``: the benchmark items in its text, an array of (item_id, share).

    ``share`` is how much of the item's words the text has in order.  The
    benchmark (item_id, text) is the set of queries, which does not grow with
    the corpus; every passage of every text is compared with all of it, a block
    of items at a time.  NULL and empty texts leak nothing, and neither do items
    without words.  Rows are judged one by one, so repeated rows agree.
    """
    items = read_items(benchmark, answer_column)
    kind = "array<struct<item_id: long, share: double>>"
    if not items:
        return F.array().cast(kind)
    vectors = word_vectors(docs.select(F.col(f"`{text_column}`").alias("text")))

    def search(block: list[Item]) -> Column:
        index = Index(block, vectors)

        def leaks(texts: pd.Series) -> pd.Series:
            found = []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                found += index.leaks(list(texts[at : at + TEXTS_AT_ONCE]))
            return pd.Series([[{"item_id": i, "share": s} for i, s in one] for one in found], dtype=object)

        return F.pandas_udf(leaks, kind)(F.col(f"`{text_column}`"))

    blocks = [items[at : at + ITEMS_PER_BLOCK] for at in range(0, len(items), ITEMS_PER_BLOCK)]
    return F.concat(*map(search, blocks))
