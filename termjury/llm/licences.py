"""Licence notices in texts, found by MinHash and checked exactly.

Texts are read in overlapping windows of five-word shingles, each twice to four
times as long as the notices it is meant for.  A window is held against a notice
if one of its minimum hashes is the notice's.  A window that holds four fifths
of a notice shares at least a sixth of all their shingles with it, so with 40
hashes it is missed less than once in a thousand times.  What is retrieved is
checked by the share of the notice's shingles that are really there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
MIN_CONTAINED = 0.8
BANDS = 40
STREAM_SHINGLES = 1 << 15
WORDS = re.compile(r"\w+")

# Notices by SPDX identifier, as their authors recommend or people commonly write them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL", "licensed under the GNU General Public License"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
]


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return found


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Hash of every run of five words."""
    words = WORDS.findall((text or "").lower())
    found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = max(len(found) - SHINGLE_WORDS + 1, 0)
    total = np.zeros(count, np.uint64)
    for n in range(SHINGLE_WORDS):
        total = (total ^ (total >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + found[n : n + count]
    return total ^ (total >> np.uint64(29))


class Notices:
    """Notices by size, with their minimum hashes."""

    def __init__(self, notices: list[tuple[str, str]]) -> None:
        rng = np.random.default_rng(23)
        self.factors = rng.integers(1, 2**63, BANDS, np.uint64) * np.uint64(2) + np.uint64(1)
        self.of_size: dict[int, list[tuple[str, np.ndarray, np.ndarray]]] = {}
        for name, text in notices:
            own = np.unique(shingles(text, WordHashes()))
            if len(own):
                lowest = np.array([(own * f).min() for f in self.factors])
                self.of_size.setdefault(len(own).bit_length() - 1, []).append((name, own, lowest))

    def retrieved(self, found: np.ndarray) -> Iterator[tuple[int, int, str, np.ndarray]]:
        """Windows (start, end) that share a minimum hash with a notice."""
        hits = {(size, n): None for size, group in self.of_size.items() for n in range(len(group))}
        for band, factor in enumerate(self.factors):
            blocks = found * factor
            for size in range(max(self.of_size, default=-1) + 1):
                blocks = np.r_[blocks, np.full(len(blocks) % 2, 2**64 - 1, np.uint64)]
                blocks = np.minimum(blocks[::2], blocks[1::2])  # of twice as many shingles as the smallest notice here
                if size in self.of_size:
                    windows = np.minimum(blocks, np.r_[blocks[1:], blocks[-1:]])
                    for n, (_, _, lowest) in enumerate(self.of_size[size]):
                        same = windows == lowest[band]
                        hits[size, n] = same if hits[size, n] is None else hits[size, n] | same
        for (size, n), same in hits.items():
            name, own, _ = self.of_size[size][n]
            for window in np.flatnonzero(same):
                yield int(window) << (size + 1), int(window + 2) << (size + 1), name, own

    def found_in(self, texts: list[str | None]) -> list[dict[str, float]]:
        """For each text its licences, with the largest share of a notice."""
        hashes = WordHashes()
        parts = [shingles(t, hashes) for t in texts]
        bounds = np.r_[0, np.cumsum([len(p) for p in parts])]
        every = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        result: list[dict[str, float]] = [{} for _ in texts]
        overlap = 4 << max(self.of_size, default=0)
        for begin in range(0, len(every), STREAM_SHINGLES):
            for start, end, name, own in self.retrieved(every[begin : begin + STREAM_SHINGLES + overlap]):
                start, end = begin + start, min(begin + end, len(every))
                for n in range(np.searchsorted(bounds, start, "right") - 1, np.searchsorted(bounds, end, "left")):
                    inside = every[max(start, bounds[n]) : min(end, bounds[n + 1])]
                    share = float(np.isin(own, inside).mean())
                    if share >= MIN_CONTAINED and share > result[n].get(name, 0):
                        result[n][name] = share
        return result


def licences(text: Column, notices: list[tuple[str, str]] = NOTICES) -> Column:
    """The licences named in the whole text: an array of (licence, contained), in name order.

    ``notices`` pairs licence names with notice texts of five words or more.
    NULL and empty texts have none.
    """
    index = Notices(notices)

    def scan(texts: pd.Series) -> pd.Series:
        found = []
        for at in range(0, len(texts), 200):
            found += index.found_in(list(texts[at : at + 200]))
        return pd.Series([[{"licence": k, "contained": v} for k, v in sorted(x.items())] for x in found], dtype=object)

    return F.pandas_udf(scan, "array<struct<licence: string, contained: double>>")(text)
