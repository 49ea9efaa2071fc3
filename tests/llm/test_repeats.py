"""Repeated passages against a comparison of all strings of 50 bytes."""

import random

import pytest

from termjury.llm import repeats
from termjury.llm.repeats import LENGTH, remove_repeats


def plain_removal(rows):
    order = sorted({i for i, _ in rows if i is not None}) + [None]
    seen, result = set(), []
    for this in order:
        new = set()
        for i, text in rows:
            if i != this:
                continue
            data = (text or "").encode()
            covered = [False] * len(data)
            for s in range(len(data) - LENGTH + 1):
                piece = data[s : s + LENGTH]
                new.add(piece)
                if piece in seen:
                    covered[s : s + LENGTH] = [True] * LENGTH
            spans = sum(c and not (p and covered[p - 1]) for p, c in enumerate(covered))
            result.append((str(i), bytes(b for b, c in zip(data, covered) if not c), len(data), sum(covered), spans))
        seen |= new
    return sorted(result)


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 5, 0])
def test_removal_matches_plain_version(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    draw = random.Random(4)
    words = ["the", "and", "thé", "of", "tion", "er", "\U0001f600", "an"]
    make = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared = [make(n) for n in (9, 14, 30, 60)]
    rows = [(7, None), (3, ""), (4, "x" * 49), (9, "x" * 400), (8, "x" * 50), (6, "ab" * 60), (5, "ab" * 40), (None, shared[3]), (None, shared[3])]
    for i in range(20, 140):
        parts = [draw.choice(shared) if draw.random() < 0.4 else make(draw.randint(1, 20)) for _ in range(draw.randint(1, 6))]
        text = draw.choice(["", " "]).join(parts)
        rows.append((i, text[draw.randint(0, 9) :]))
    rows += [(20, rows[-1][1]), (150, rows[30][1]), (151, rows[30][1]), (151, rows[30][1]), (152, make(3000)), (153, "z" + rows[-1][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as row", "3 as at")
    got = remove_repeats(docs).select("doc.doc_id", "kept", "n_bytes", "n_removed", "n_spans").collect()
    assert sorted((str(r.doc_id), bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got) == plain_removal(rows)
    assert remove_repeats(docs.limit(0)).count() == 0
